-- needs: director_network_risk
-- query
SELECT director, count(DISTINCT officer_id) AS officers
FROM (SELECT 'DIR-' || upper(substr(md5(officer_id || 'demo-salt-2026'), 1, 8)) AS director, officer_id
      FROM director_network_risk)
GROUP BY director
HAVING count(DISTINCT officer_id) > 1
