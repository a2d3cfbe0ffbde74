WITH ratings AS (
    SELECT submission_id, template_id, respondent_id, section_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
)
SELECT submission_id, s.template_id, s.respondent_id, submitted_at,
    count(rating) AS scored_answers, avg(rating) AS score
FROM submissions s LEFT JOIN ratings USING (submission_id)
GROUP BY ALL
