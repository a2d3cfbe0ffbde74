WITH active AS (
    SELECT DISTINCT respondent_id,
        date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS active_month
    FROM submissions
), members AS (
    SELECT respondent_id, min(active_month) AS cohort_month FROM active GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
    cohort_size, count(*) AS active_respondents, count(*) / cohort_size AS active_share
FROM active JOIN members USING (respondent_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
