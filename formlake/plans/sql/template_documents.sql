SELECT template_id, name, version, status, definition_json, created_at,
    count(question_id)::INT AS question_count,
    coalesce(
        list(
            struct_pack(ordinal, question_key, question_id, section_key, prompt, question_type,
                required, options_json)
            ORDER BY ordinal, question_key
        ) FILTER (question_id IS NOT NULL),
        []
    ) AS questions
FROM templates LEFT JOIN questions USING (template_id)
GROUP BY ALL
