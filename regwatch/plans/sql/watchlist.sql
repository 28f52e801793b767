-- needs: report_export
-- query
SELECT company_number, company_name, company_status, post_town, sic_description, risk_score, risk_tier,
       CASE WHEN risk_score < 3 THEN '0-2' WHEN risk_score < 6 THEN '3-5'
            WHEN risk_score <= 15 THEN '6-15' END AS score_band
FROM report_export
ORDER BY risk_score DESC, company_number ASC
