-- needs: report_export
-- query
SELECT risk_tier, count(*) AS companies, count(*) / sum(count(*)) OVER () AS share
FROM report_export
GROUP BY risk_tier
ORDER BY companies DESC, risk_tier ASC
