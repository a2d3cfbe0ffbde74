WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN try_cast(regexp_replace(event_time, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS event_ts
    FROM response_facts
)
SELECT submission_id, question_key, event_ts, template_id, respondent_id, answer_text,
    answer_numeric, answer_json['value'] AS answer_value, question_id, section_key, question_type
FROM timed LEFT JOIN questions USING (template_id, question_key)
WHERE submission_id IS NOT NULL AND question_key IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY submission_id, question_key
    ORDER BY event_ts DESC, answer_numeric DESC, answer_text DESC, answer_value DESC,
        template_id DESC, respondent_id DESC
) = 1
