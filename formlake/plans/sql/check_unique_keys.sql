WITH keyed (table_name, key_kind, key_1, key_2) AS (
    SELECT 'questions', 'composite', template_id, question_key FROM questions
    UNION ALL SELECT 'responses', 'composite', submission_id, question_key FROM responses
    UNION ALL SELECT 'response_facts', 'composite', submission_id, question_key FROM response_facts
    UNION ALL SELECT 'templates', 'primary', template_id, NULL FROM templates
    UNION ALL SELECT 'questions', 'primary', question_id, NULL FROM questions
    UNION ALL SELECT 'submissions', 'primary', submission_id, NULL FROM submissions
    UNION ALL SELECT 'responses', 'primary', response_id, NULL FROM responses
    UNION ALL SELECT 'submission_facts', 'primary', submission_id, NULL FROM submission_facts
)
SELECT *, count(*) AS row_count
FROM keyed
WHERE key_1 IS NOT NULL AND (key_kind = 'primary' OR key_2 IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
