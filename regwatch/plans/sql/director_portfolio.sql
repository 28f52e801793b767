-- needs: director_risk_masked
-- query
SELECT director, risk_label,
       CAST(sum(total_companies) AS BIGINT) AS total_companies,
       CAST(sum(insolvent_companies) AS BIGINT) AS insolvent_companies,
       CAST(sum(dissolved_companies) AS BIGINT) AS dissolved_companies
FROM director_risk_masked
GROUP BY director, risk_label
ORDER BY insolvent_companies DESC, director ASC, risk_label ASC
