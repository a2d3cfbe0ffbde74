WITH span AS (
    SELECT min((submitted_at AT TIME ZONE 'UTC')::DATE) AS first_day,
        max((submitted_at AT TIME ZONE 'UTC')::DATE) AS last_day
    FROM submissions
), days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM span
)
SELECT calendar_date, year(calendar_date)::INT AS calendar_year,
    quarter(calendar_date)::INT AS calendar_quarter, month(calendar_date)::INT AS calendar_month,
    isoyear(calendar_date)::INT AS iso_year, week(calendar_date)::INT AS iso_week,
    isodow(calendar_date)::INT AS iso_weekday
FROM days
