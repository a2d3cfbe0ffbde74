WITH judged AS (
    SELECT p.*,
        CASE WHEN churn_score BETWEEN 0 AND 1
            AND predicted_at + INTERVAL 2160 HOURS <= TIMESTAMPTZ '2026-01-01 00:00:00Z'
        THEN NOT EXISTS (
            SELECT 1 FROM submissions s
            WHERE s.respondent_id = p.respondent_id AND submitted_at > predicted_at
                AND submitted_at <= predicted_at + INTERVAL 2160 HOURS
        ) END AS churned
    FROM (SELECT DISTINCT * FROM served_predictions) p
), monthly AS (
    SELECT *, date_trunc('month', predicted_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM judged
    WHERE churned IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM monthly
    WINDOW by_score AS (PARTITION BY model_version, month_start ORDER BY churn_score)
)
SELECT model_version, month_start, count(*) AS predictions, avg(churned::INT) AS churn_rate,
    avg(churn_score) AS mean_score, avg((churn_score - churned::INT) ** 2) AS brier,
    (avg(mean_rank) FILTER (churned) - (count(*) FILTER (churned) + 1) / 2)
        / nullif(count(*) FILTER (NOT churned), 0) AS auc
FROM ranked
GROUP BY model_version, month_start
