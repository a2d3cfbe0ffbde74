WITH ratings AS (
    SELECT submission_id, template_id, respondent_id, section_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
), facts AS (
    SELECT s.respondent_id, submission_id, (submitted_at AT TIME ZONE 'UTC')::DATE AS day, rating
    FROM submissions s LEFT JOIN ratings USING (submission_id)
), snapshots AS (
    SELECT unnest(generate_series(DATE '2024-02-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE
        AS snapshot_date
)
SELECT respondent_id, snapshot_date, count(DISTINCT submission_id) AS submissions_total,
    count(DISTINCT submission_id) FILTER (day >= snapshot_date - 30) AS submissions_30d,
    (snapshot_date - max(day))::INT AS days_since_last,
    date_trunc('month', min(day))::DATE AS cohort_month, count(rating) AS ratings,
    avg(rating) AS avg_rating
FROM facts JOIN snapshots ON day < snapshot_date
GROUP BY respondent_id, snapshot_date
