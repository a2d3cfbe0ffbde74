WITH ratings AS (
    SELECT submission_id, template_id, respondent_id, section_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
), facts AS (
    SELECT name AS template_name, channel, s.submission_id, s.respondent_id, rating,
        date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM submissions s
    JOIN templates USING (template_id)
    LEFT JOIN ratings USING (submission_id)
)
SELECT template_name, channel, month_start, count(DISTINCT submission_id) AS submissions,
    count(DISTINCT respondent_id) AS respondents, count(rating) AS ratings,
    avg(rating) AS avg_rating
FROM facts
GROUP BY CUBE (template_name, channel, month_start)
HAVING count(*) > 0
