SELECT edit_id, form_id, question_key, (row_number() OVER answer)::INT AS revision, value_json,
    lag(value_json) OVER answer AS previous_value_json, edited_at AS valid_from,
    lead(edited_at) OVER answer AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM answer_edits)
WINDOW answer AS (PARTITION BY form_id, question_key ORDER BY edited_at, edit_id)
