-- needs: gold_scoring, dim_sic
-- query
SELECT g.sic_code, s.sic_description, g.companies, g.mean_score, g.high, g.medium, g.low,
       g.high / g.companies AS share_high
FROM (
    SELECT sic_code, count(*) AS companies, avg(risk_score) AS mean_score,
           count(*) FILTER (WHERE risk_tier = 'High') AS high,
           count(*) FILTER (WHERE risk_tier = 'Medium') AS medium,
           count(*) FILTER (WHERE risk_tier = 'Low') AS low
    FROM gold_scoring
    GROUP BY sic_code
) g
LEFT JOIN dim_sic s ON s.sic_code = g.sic_code
ORDER BY g.companies DESC, g.sic_code ASC NULLS LAST
