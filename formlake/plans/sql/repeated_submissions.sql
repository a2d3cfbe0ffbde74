WITH contents AS (
    SELECT submission_id,
        list(json_array(question_key, answer_text, answer_numeric, answer_json)::VARCHAR
            ORDER BY question_key) AS content
    FROM responses
    GROUP BY submission_id
)
SELECT submission_id, lag(submission_id) OVER alike AS previous_submission_id, respondent_id,
    template_id,
    (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER alike)) / 1e6 AS gap_seconds
FROM submissions LEFT JOIN contents USING (submission_id)
WINDOW alike AS (
    PARTITION BY respondent_id, template_id, content ORDER BY submitted_at, submission_id
)
QUALIFY gap_seconds <= 60
