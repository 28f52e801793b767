-- needs: silver_officers
-- query
SELECT m.position, m.metric, m.part AS rows, m.whole AS of_rows, m.part / nullif(m.whole, 0)::DOUBLE AS share
FROM (
    SELECT 1 AS position, 'corporate_officers' AS metric,
           count(*) FILTER (WHERE is_corporate) AS part, count(*) AS whole FROM silver_officers
    UNION ALL
    SELECT 2, 'unknown_role', count(*) FILTER (WHERE is_corporate IS NULL), count(*) FROM silver_officers
    UNION ALL
    SELECT 3, 'approximate_appointment_date',
           count(*) FILTER (WHERE appointed_on IS NULL AND appointed_before IS NOT NULL), count(*)
    FROM silver_officers WHERE is_corporate = false
    UNION ALL
    SELECT 4, 'undated_appointment', count(*) FILTER (WHERE appointed_effective IS NULL), count(*)
    FROM silver_officers WHERE is_corporate = false
    UNION ALL
    SELECT 5, 'pre_1992_marked', count(*) FILTER (WHERE is_pre_1992), count(*)
    FROM silver_officers WHERE is_corporate = false
    UNION ALL
    SELECT 6, 'missing_officer_id', count(*) FILTER (WHERE officer_id IS NULL), count(*)
    FROM silver_officers WHERE is_corporate = false
    UNION ALL
    SELECT 7, 'repeated_at_company', count(*) FILTER (WHERE listed > 1), count(*)
    FROM (
        SELECT count(*) OVER (PARTITION BY company_number, officer_id) AS listed
        FROM silver_officers WHERE is_corporate = false AND officer_id IS NOT NULL
    )
) AS m
ORDER BY m.position
