-- needs: gold_scoring, hash_sample
-- query
SELECT cohort, companies, overdue, CASE WHEN companies > 0 THEN overdue / companies END AS rate
FROM (
    SELECT 'enriched' AS cohort, count(*) FILTER (WHERE is_enriched) AS companies,
           count(*) FILTER (WHERE is_enriched AND f_accounts_overdue) AS overdue FROM gold_scoring
    UNION ALL
    SELECT 'bulk_only', count(*) FILTER (WHERE NOT is_enriched),
           count(*) FILTER (WHERE NOT is_enriched AND f_accounts_overdue) FROM gold_scoring
    UNION ALL
    SELECT 'hash_sample', count(*), count(*) FILTER (WHERE f_accounts_overdue)
    FROM gold_scoring WHERE company_number IN (SELECT company_number FROM hash_sample)
    UNION ALL
    SELECT 'register', count(*), count(*) FILTER (WHERE f_accounts_overdue) FROM gold_scoring
)
