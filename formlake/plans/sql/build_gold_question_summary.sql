SELECT template_id, question_key, count(*) AS response_count,
    sum(answer_numeric) / count(answer_numeric) AS avg_numeric_answer
FROM response_facts
GROUP BY ALL
