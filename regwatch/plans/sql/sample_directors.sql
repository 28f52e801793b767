-- needs: silver_officers
-- Distinct active human directors of the enriched companies.
SELECT DISTINCT officer_id
FROM silver_officers
WHERE is_corporate = false AND is_active_officer AND officer_id IS NOT NULL
