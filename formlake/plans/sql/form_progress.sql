WITH forms AS (
    SELECT form_id, template_id, question_key AS last_key
    FROM answer_edits
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY edited_at DESC, edit_id DESC) = 1
), touched AS (
    SELECT DISTINCT form_id, question_key, true AS is_touched FROM answer_edits
)
SELECT form_id, template_id, count(questions.question_key) AS question_count,
    count(is_touched) AS touched_count,
    touched_count / nullif(question_count, 0) AS completion,
    ((200 * touched_count + question_count) // nullif(2 * question_count, 0))::INT AS completion_pct
FROM forms
LEFT JOIN questions USING (template_id)
LEFT JOIN touched USING (form_id, question_key)
GROUP BY form_id, template_id
