-- needs: calibration_profile
-- query
SELECT CAST(row_number() OVER (ORDER BY x DESC, officer_id ASC) AS INTEGER) AS rank,
       officer_id, dissolved_companies, insolvent_companies, adverse_companies, x AS adverse_to_insolvent_x
FROM (SELECT *, floor((20 * adverse_companies + insolvent_companies) / (2 * insolvent_companies)) / 10.0 AS x
      FROM calibration_profile WHERE insolvent_companies >= 1)
ORDER BY x DESC, officer_id ASC
LIMIT 5
