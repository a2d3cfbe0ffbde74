WITH facts AS (
    SELECT respondent_id, submission_id, event_time FROM submission_facts
    UNION ALL SELECT respondent_id, submission_id, event_time FROM response_facts
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN try_cast(regexp_replace(event_time, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS event_ts
    FROM facts
), gaps AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER timeline) AS gap
    FROM timed
    WHERE respondent_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY respondent_id ORDER BY event_ts)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800e6) OVER timeline AS session_number
    FROM gaps
    WINDOW timeline AS (PARTITION BY respondent_id ORDER BY event_ts)
)
SELECT respondent_id, session_number, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count, count(DISTINCT submission_id) AS submission_count
FROM numbered
GROUP BY ALL
