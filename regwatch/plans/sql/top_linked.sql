-- needs: calibration_profile
-- query
SELECT CAST(row_number() OVER (ORDER BY total_companies DESC, officer_id ASC) AS INTEGER) AS rank,
       officer_id, total_companies, insolvent_companies, dissolved_companies
FROM calibration_profile
ORDER BY total_companies DESC, officer_id ASC
LIMIT 5
