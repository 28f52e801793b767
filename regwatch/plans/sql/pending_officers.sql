-- needs: silver_officers, sample_numbers, stored_officers
-- query
SELECT officer_id, min(officer_name) AS officer_name
FROM silver_officers
WHERE is_corporate = false AND is_active_officer AND officer_id IS NOT NULL
  AND company_number IN (SELECT company_number FROM sample_numbers)
  AND officer_id NOT IN (SELECT officer_id FROM stored_officers)
GROUP BY officer_id
ORDER BY officer_id
