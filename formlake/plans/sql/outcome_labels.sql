WITH ratings AS (
    SELECT submission_id, template_id, respondent_id, section_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
), scored AS (
    SELECT submission_id, s.respondent_id, avg(rating) AS score,
        (submitted_at AT TIME ZONE 'UTC')::DATE - DATE '2025-10-01' AS days_after_cutoff
    FROM submissions s LEFT JOIN ratings USING (submission_id)
    GROUP BY ALL
)
SELECT respondent_id, TIMESTAMPTZ '2025-10-01 00:00:00Z' AS label_time,
    count(*) FILTER (days_after_cutoff BETWEEN 0 AND 89) AS horizon_submissions,
    horizon_submissions = 0 AS churned,
    avg(score) FILTER (days_after_cutoff BETWEEN 0 AND 89) AS mean_score,
    round(mean_score, 9) >= 4 AS ready, round(mean_score, 9) <= 2 AS at_risk
FROM scored
GROUP BY respondent_id
HAVING min(days_after_cutoff) < 0
