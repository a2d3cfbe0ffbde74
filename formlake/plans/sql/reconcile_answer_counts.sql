WITH headers AS (
    SELECT submission_id, max(answer_count) AS declared_answers, true AS has_header
    FROM submission_facts
    GROUP BY submission_id
), received AS (
    SELECT submission_id, count(DISTINCT question_key) AS n FROM response_facts GROUP BY ALL
)
SELECT submission_id, declared_answers, coalesce(n, 0) AS received_answers,
    CASE WHEN has_header IS NULL THEN 'no_header'
        WHEN declared_answers IS NULL THEN 'unknown_count'
        WHEN received_answers < declared_answers THEN 'short'
        WHEN received_answers > declared_answers THEN 'surplus' END AS state
FROM headers FULL JOIN received USING (submission_id)
WHERE submission_id IS NOT NULL AND state IS NOT NULL
