-- needs: bulk_lines
-- query
SELECT table_name, key_value, rows FROM (
    SELECT 'register_rows' AS table_name, companynumber AS key_value, count(*) AS rows
    FROM bulk_lines GROUP BY companynumber
    UNION ALL
    SELECT 'sample_targets', trim(company_number, ' '), count(*) FROM sample_targets GROUP BY 2
    UNION ALL
    SELECT 'model_calls', CAST(call_id AS VARCHAR), count(*) FROM model_calls GROUP BY 2
    UNION ALL
    SELECT 'extraction_labels', company_number, count(*) FROM extraction_labels GROUP BY 2
) WHERE key_value IS NULL OR rows > 1
