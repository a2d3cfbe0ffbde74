SELECT template_id, name, version, status, created_at AS valid_from,
    lead(created_at) OVER (PARTITION BY name ORDER BY created_at, version, template_id) AS valid_to,
    valid_to IS NULL AS is_current
FROM templates
