-- needs: silver_refresh, gold_scoring
-- query
SELECT postcode_key, companies, active_companies, flagged_companies,
       companies / (SELECT count(*) FROM silver_refresh) AS share_of_register
FROM (
    SELECT c.postcode_key, count(*) AS companies,
           count(*) FILTER (WHERE c.is_active) AS active_companies,
           count(*) FILTER (WHERE g.risk_tier IN ('High', 'Medium')) AS flagged_companies
    FROM silver_refresh c
    LEFT JOIN gold_scoring g USING (company_number)
    WHERE c.postcode_key <> ''
    GROUP BY c.postcode_key
)
WHERE companies >= 25
ORDER BY companies DESC, postcode_key ASC
