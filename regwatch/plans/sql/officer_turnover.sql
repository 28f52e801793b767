-- needs: silver_officers
-- query
SELECT company_number,
       count(*) FILTER (WHERE appointed_effective >= DATE '2025-10-01'
                           OR resigned_on >= DATE '2025-10-01') AS recent_officer_changes
FROM silver_officers
WHERE is_corporate = false
GROUP BY company_number
