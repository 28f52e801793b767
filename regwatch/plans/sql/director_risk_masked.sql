-- needs: director_network_risk
-- query
SELECT 'DIR-' || upper(substr(md5(officer_id || 'demo-salt-2026'), 1, 8)) AS director,
       total_companies, insolvent_companies, dissolved_companies, classification,
       CASE classification WHEN 'network_risk_high' THEN 'High' WHEN 'network_risk_medium' THEN 'Medium'
                           WHEN 'network_risk_low' THEN 'Low' ELSE 'None' END AS risk_label
FROM director_network_risk
