SELECT form_id, question_key, edit_id, template_id, respondent_id, value_json, edited_at
FROM answer_edits
QUALIFY row_number() OVER (
    PARTITION BY form_id, question_key ORDER BY edited_at DESC, edit_id DESC
) = 1
