WITH ratings AS (
    SELECT submission_id, template_id, respondent_id, section_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
), sections AS (
    SELECT DISTINCT template_id, section_key FROM questions WHERE question_type = 'rating'
)
SELECT template_id, section_key, count(rating) AS ratings,
    count(DISTINCT submission_id) AS submissions, avg(rating) AS avg_maturity
FROM sections LEFT JOIN ratings USING (template_id, section_key)
GROUP BY ALL
