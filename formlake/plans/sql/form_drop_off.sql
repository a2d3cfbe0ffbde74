WITH forms AS (
    SELECT form_id, template_id, question_key AS last_key
    FROM answer_edits
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY edited_at DESC, edit_id DESC) = 1
), touched AS (
    SELECT DISTINCT form_id, question_key, true AS is_touched FROM answer_edits
)
SELECT template_id, question_key, ordinal, count(forms.form_id) AS forms,
    count(is_touched) AS forms_touched,
    count(*) FILTER (last_key = question_key) AS forms_stopped,
    forms_stopped / nullif(forms_touched, 0) AS stop_rate
FROM questions
LEFT JOIN forms USING (template_id)
LEFT JOIN touched USING (form_id, question_key)
GROUP BY template_id, question_key, ordinal
