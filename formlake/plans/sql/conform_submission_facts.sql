WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN try_cast(regexp_replace(event_time, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS event_ts
    FROM submission_facts
), earliest AS (
    SELECT * FROM timed
    WHERE submission_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY submission_id
        ORDER BY event_ts, answer_count DESC, template_id DESC, respondent_id DESC, channel DESC
    ) = 1
)
SELECT submission_id, event_ts, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date, template_id,
    respondent_id, channel, answer_count, t.name AS template_name, t.version AS template_version,
    (
        SELECT v.template_id FROM templates v
        WHERE v.name = t.name AND v.created_at <= event_ts
        ORDER BY v.created_at DESC, v.version DESC, v.template_id DESC
        LIMIT 1
    ) AS in_force_template_id
FROM earliest LEFT JOIN templates t USING (template_id)
