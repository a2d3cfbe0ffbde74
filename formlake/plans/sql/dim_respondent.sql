SELECT respondent_id, min(submitted_at) AS first_seen, max(submitted_at) AS last_seen,
    count(*) AS submission_count, count(DISTINCT template_id) AS template_count,
    last(channel ORDER BY submitted_at, submission_id) AS latest_channel
FROM submissions
GROUP BY respondent_id
