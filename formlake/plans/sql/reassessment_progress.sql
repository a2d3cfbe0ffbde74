WITH ratings AS (
    SELECT submission_id, template_id, question_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
), steps AS (
    SELECT submission_id, lag(submission_id) OVER series AS previous_submission_id,
        respondent_id, name AS template_name, (day - lag(day) OVER series)::INTEGER AS days_between
    FROM (SELECT *, floor(epoch_us(submitted_at) / 86400e6) AS day FROM submissions)
    JOIN templates USING (template_id)
    WHERE submission_id IN (SELECT submission_id FROM ratings)
    WINDOW series AS (PARTITION BY respondent_id, name ORDER BY submitted_at, submission_id)
), changes AS (
    SELECT steps.submission_id, later.rating - earlier.rating AS change
    FROM steps
    JOIN ratings AS later ON later.submission_id = steps.submission_id
    JOIN ratings AS earlier
        ON earlier.submission_id = previous_submission_id AND earlier.question_key = later.question_key
)
SELECT submission_id, previous_submission_id, respondent_id, template_name, days_between,
    count(change) AS shared_questions, count(*) FILTER (change > 0) AS improved,
    count(*) FILTER (change < 0) AS declined, avg(change) AS mean_change
FROM steps LEFT JOIN changes USING (submission_id)
WHERE previous_submission_id IS NOT NULL
GROUP BY ALL
