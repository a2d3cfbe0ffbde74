WITH ratings AS (
    SELECT submission_id, template_id, respondent_id, submitted_at, answer_numeric AS rating,
        row_number() OVER form AS place, lag(answer_numeric, 2) OVER form AS two_before
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
    WINDOW form AS (PARTITION BY submission_id ORDER BY ordinal, question_key)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY submission_id, rating ORDER BY place) AS island FROM ratings
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY submission_id, rating, island) AS run FROM islands
)
SELECT submission_id, template_id, respondent_id, submitted_at, count(*)::INTEGER AS ratings,
    max(run)::INTEGER AS longest_run, round(stddev_pop(rating), 9) AS rating_stddev,
    CASE WHEN count(*) < 4 THEN 'too_short'
        WHEN min(rating) = max(rating) THEN 'straight_line'
        WHEN bool_and(rating = two_before) THEN 'alternating'
        ELSE 'varied' END AS pattern
FROM runs GROUP BY submission_id, template_id, respondent_id, submitted_at
