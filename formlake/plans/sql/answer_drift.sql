WITH given AS (
    SELECT template_id, question_key,
        submitted_at < TIMESTAMPTZ '2025-01-01 00:00:00Z' AS is_baseline,
        CASE question_type WHEN 'rating' THEN answer_numeric::VARCHAR
            WHEN 'single_select' THEN answer_text END AS answer_value
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
), counted AS (
    SELECT template_id, question_key, answer_value, count(*) FILTER (is_baseline) AS earlier,
        count(*) FILTER (NOT is_baseline) AS later
    FROM given
    WHERE answer_value IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER question AS p,
        (later + 0.5) / sum(later + 0.5) OVER question AS q
    FROM counted
    WINDOW question AS (PARTITION BY template_id, question_key)
)
SELECT template_id, question_key, sum(earlier)::BIGINT AS baseline_count,
    sum(later)::BIGINT AS current_count, count(*) AS buckets,
    CASE WHEN baseline_count > 0 AND current_count > 0 THEN sum((p - q) * ln(p / q)) END AS psi
FROM shares
GROUP BY template_id, question_key
