-- needs: gold_scoring
-- query
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, company_number ASC) AS INTEGER) AS rank,
       company_number, company_name, risk_score, risk_tier
FROM gold_scoring
ORDER BY risk_score DESC, company_number ASC
LIMIT 20
