-- Exact cost of each distinct call, under its own type and under 'all'.
SELECT query_type, cost FROM (
    SELECT query_type,
           CAST(in_tokens AS DECIMAL(20, 0)) * CAST('0.0000008' AS DECIMAL(20, 10))
           + CAST(coalesce(out_tokens, 0) AS DECIMAL(20, 0)) * CAST('0.000004' AS DECIMAL(20, 10)) AS cost,
           row_number() OVER (PARTITION BY call_id) AS rn
    FROM model_calls
) WHERE rn = 1
UNION ALL
SELECT 'all', cost FROM (
    SELECT CAST(in_tokens AS DECIMAL(20, 0)) * CAST('0.0000008' AS DECIMAL(20, 10))
           + CAST(coalesce(out_tokens, 0) AS DECIMAL(20, 0)) * CAST('0.000004' AS DECIMAL(20, 10)) AS cost,
           row_number() OVER (PARTITION BY call_id) AS rn
    FROM model_calls
) WHERE rn = 1
