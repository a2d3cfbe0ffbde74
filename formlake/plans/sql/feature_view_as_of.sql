WITH days AS (
    SELECT respondent_id, (submitted_at AT TIME ZONE 'UTC')::DATE AS activity_date, count(*) AS n
    FROM submissions
    GROUP BY ALL
), velocity AS (
    SELECT d.respondent_id, d.activity_date, d.n AS submissions_1d,
        (sum(e.n) FILTER (d.activity_date - e.activity_date < 7))::BIGINT AS submissions_7d,
        sum(e.n)::BIGINT AS submissions_30d
    FROM days d
    JOIN days e ON e.respondent_id = d.respondent_id
        AND d.activity_date - e.activity_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT r.*, activity_date AS feature_date, submissions_1d, submissions_7d, submissions_30d
FROM outcome_reviews r
ASOF LEFT JOIN velocity v
    ON r.respondent_id = v.respondent_id AND (reviewed_at AT TIME ZONE 'UTC')::DATE > activity_date
