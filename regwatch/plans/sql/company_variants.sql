-- needs: silver_officers, calibration_profile
-- query
SELECT count(*) AS assessable_companies,
       count(*) FILTER (WHERE v1) AS v1_flagged,
       count(*) FILTER (WHERE worst >= 10) AS v3_high,
       count(*) FILTER (WHERE worst BETWEEN 5 AND 9) AS v3_medium,
       count(*) FILTER (WHERE worst >= 5) AS v3_flagged
FROM (
    SELECT o.company_number, bool_or(p.adverse_companies >= 3) AS v1, max(p.insolvent_companies) AS worst
    FROM silver_officers o
    JOIN calibration_profile p USING (officer_id)
    WHERE o.is_corporate = false AND o.is_active_officer
    GROUP BY o.company_number
)
