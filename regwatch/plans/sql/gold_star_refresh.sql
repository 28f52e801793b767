-- needs: silver_refresh, silver_company_live
-- query
SELECT c.company_number, c.company_name,
       coalesce(l.live_status, c.company_status) AS company_status,
       l.company_type, c.incorporation_date,
       coalesce(l.date_of_creation, c.incorporation_date) AS date_of_creation,
       c.postcode_key, c.post_town, c.sic_code,
       l.company_number IS NOT NULL AS is_enriched
FROM silver_refresh c
LEFT JOIN silver_company_live l USING (company_number)
