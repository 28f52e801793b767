-- needs: silver_officers, director_network_risk
-- query
SELECT o.company_number,
       max(CASE d.classification WHEN 'network_risk_high' THEN 3 WHEN 'network_risk_medium' THEN 2 ELSE 0 END)
           AS network_risk_level,
       max(d.insolvent_companies) AS worst_director_insolvencies
FROM silver_officers o
JOIN director_network_risk d USING (officer_id)
WHERE o.is_corporate = false AND o.is_active_officer
GROUP BY o.company_number
