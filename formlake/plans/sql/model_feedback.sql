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
)
SELECT model_version,
    count(*) FILTER (churned AND churn_score >= 0.5) AS true_positives,
    count(*) FILTER (NOT churned AND churn_score >= 0.5) AS false_positives,
    count(*) FILTER (churned AND churn_score < 0.5) AS false_negatives,
    count(*) FILTER (NOT churned AND churn_score < 0.5) AS true_negatives,
    count(*) FILTER (churned IS NULL) AS unjudged,
    true_positives / nullif(true_positives + false_positives, 0) AS churn_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS churn_recall
FROM judged
GROUP BY model_version
