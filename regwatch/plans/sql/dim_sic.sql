-- needs: silver_refresh
-- query
SELECT sic_code, max(nullif(trim(split_part(sic_text, ' - ', 2), ' '), '')) AS sic_description
FROM silver_refresh
WHERE sic_code IS NOT NULL
GROUP BY sic_code
