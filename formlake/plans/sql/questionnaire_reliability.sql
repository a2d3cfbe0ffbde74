WITH ratings AS (
    SELECT submission_id, template_id, question_key, answer_numeric AS rating
    FROM submissions
    JOIN responses USING (submission_id)
    JOIN questions USING (template_id, question_key)
    WHERE question_type = 'rating' AND answer_numeric BETWEEN 1 AND 5
), asked AS (
    SELECT template_id, question_key, (count(*) OVER (PARTITION BY template_id))::INTEGER AS items
    FROM questions WHERE question_type = 'rating'
), complete AS (
    SELECT *, sum(rating) OVER (PARTITION BY submission_id) AS total
    FROM ratings JOIN asked USING (template_id, question_key)
    QUALIFY count(*) OVER (PARTITION BY submission_id) = items
), variances AS (
    SELECT template_id, question_key, count(*) AS cases, var_samp(rating) AS of_item,
        var_samp(total) AS of_total, var_samp(total - rating) AS of_rest,
        covar_samp(rating, total - rating) AS with_rest,
        sum(var_samp(rating)) OVER (PARTITION BY template_id) AS of_items
    FROM complete GROUP BY template_id, question_key
)
SELECT template_id, question_key, items, coalesce(cases, 0) AS cases,
    items / nullif(items - 1, 0) * (1 - of_items / nullif(of_total, 0)) AS alpha,
    (items - 1) / nullif(items - 2, 0) * (1 - (of_items - of_item) / nullif(of_rest, 0)) AS alpha_without,
    with_rest / nullif(sqrt(of_item * of_rest), 0) AS rest_correlation
FROM asked LEFT JOIN variances USING (template_id, question_key)
