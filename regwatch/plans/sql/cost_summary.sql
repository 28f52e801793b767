-- needs: call_costs
-- query
SELECT query_type, n,
       CAST(round(sum(cost) / n, 5) AS DOUBLE) AS mean_gbp,
       CAST(round(max(CASE WHEN idx = least(floor(0.95 * n), n - 1) THEN cost END), 5) AS DOUBLE) AS p95_gbp,
       CAST(round(sum(cost), 4) AS DOUBLE) AS total_gbp
FROM (
    SELECT query_type, cost,
           row_number() OVER (PARTITION BY query_type ORDER BY cost) - 1 AS idx,
           count(*) OVER (PARTITION BY query_type) AS n
    FROM call_costs
)
GROUP BY query_type, n
ORDER BY query_type
