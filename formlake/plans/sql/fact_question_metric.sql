WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN try_cast(regexp_replace(event_time, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS event_ts
    FROM response_facts
)
SELECT template_id, question_key, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
    count(*) AS response_count,
    count(*) FILTER (
        answer_numeric IS NOT NULL
        OR regexp_matches(answer_text, '[^ \t\n\v\f\r]')
        OR answer_json['value'] NOT IN ('', '[]', '{}')
        OR (cardinality(answer_json) > 0 AND NOT map_contains(answer_json, 'value'))
    ) AS answered_count,
    count(answer_numeric) AS numeric_count, sum(answer_numeric)::BIGINT AS numeric_sum,
    min(answer_numeric) AS numeric_min, max(answer_numeric) AS numeric_max
FROM timed
GROUP BY ALL
