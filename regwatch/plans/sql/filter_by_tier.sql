-- needs: flags_long, report_export
-- query
SELECT * FROM flags_long
WHERE company_number IN (SELECT company_number FROM report_export WHERE risk_tier IN ('High', 'Medium'))
