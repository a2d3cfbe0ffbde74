WITH ratings AS (
    SELECT submission_id, template_id, respondent_id, section_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
), latest AS (
    SELECT submission_id FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY template_id, respondent_id ORDER BY submitted_at DESC, submission_id DESC
    ) = 1
), scores AS (
    SELECT template_id, section_key, respondent_id, submission_id,
        sum(rating) / count(*) AS section_score
    FROM ratings JOIN latest USING (submission_id)
    GROUP BY ALL
)
SELECT *, count(*) OVER section AS peers,
    rank() OVER (section ORDER BY section_score DESC) AS peer_rank,
    cume_dist() OVER (section ORDER BY section_score) AS percentile
FROM scores
WINDOW section AS (PARTITION BY template_id, section_key)
