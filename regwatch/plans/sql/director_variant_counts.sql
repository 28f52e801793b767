-- needs: calibration_profile
-- Directors flagged by each rule, in one row.
SELECT count(*) AS base,
       count(*) FILTER (WHERE adverse_companies >= 3) AS v1,
       count(*) FILTER (WHERE adverse_companies >= 3 AND total_companies > 0
                          AND 2 * adverse_companies >= total_companies) AS v2,
       count(*) FILTER (WHERE insolvent_companies >= 3) AS isolation,
       count(*) FILTER (WHERE insolvent_companies >= 5) AS v3,
       count(*) FILTER (WHERE insolvent_companies >= 10) AS v3_high,
       count(*) FILTER (WHERE insolvent_companies BETWEEN 5 AND 9) AS v3_medium
FROM calibration_profile
