SELECT template_id, respondent_id, question_key, answer_text, answer_numeric, event_time
FROM response_facts
WHERE question_key IS NULL
