WITH children (child_table, parent_table, missing_key) AS (
    SELECT 'questions', 'templates', template_id FROM questions
    UNION ALL SELECT 'submissions', 'templates', template_id FROM submissions
    UNION ALL SELECT 'submission_facts', 'templates', template_id FROM submission_facts
    UNION ALL SELECT 'response_facts', 'templates', template_id FROM response_facts
    UNION ALL SELECT 'responses', 'submissions', submission_id FROM responses
    UNION ALL SELECT 'response_facts', 'submission_facts', submission_id FROM response_facts
), parents (parent_table, missing_key) AS (
    SELECT 'templates', template_id FROM templates
    UNION ALL SELECT 'submissions', submission_id FROM submissions
    UNION ALL SELECT 'submission_facts', submission_id FROM submission_facts
)
SELECT child_table, parent_table, missing_key, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent_table, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
