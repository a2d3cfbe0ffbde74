WITH checked AS (
    SELECT 'submission_facts' AS table_name, submission_id,
        unnest(['submission_id', 'template_id', 'respondent_id', 'channel']) AS column_name,
        unnest([submission_id, template_id, respondent_id, channel]) AS content,
        unnest([26, 26, 120, 50]) AS max_length
    FROM submission_facts
    UNION ALL
    SELECT 'response_facts', submission_id,
        unnest(['submission_id', 'template_id', 'respondent_id', 'question_key']),
        unnest([submission_id, template_id, respondent_id, question_key]),
        unnest([26, 26, 120, 120])
    FROM response_facts
)
SELECT table_name, submission_id, column_name,
    if(content IS NULL, 'null_value', 'too_long') AS reason, count(*) AS row_count
FROM checked
WHERE content IS NULL OR length(content) > max_length
GROUP BY ALL
