-- needs: silver_company_live, silver_officers, network_refresh
-- query
SELECT k.position, k.coverage, k.meaning,
       count(x.company_number) AS companies,
       count(x.company_number) / nullif((SELECT count(*) FROM silver_company_live), 0)::DOUBLE AS share,
       count(x.company_number) FILTER (WHERE x.truncated) AS truncated_officer_lists
FROM (
    VALUES (1, 'assessed', 'an active human officer with a stored appointment history'),
           (2, 'no_history', 'active human officers with an id, none with a stored history yet'),
           (3, 'no_officer_id', 'active human officers, none with an officer id'),
           (4, 'no_active_human', 'human officers, all resigned'),
           (5, 'no_human', 'officers, none of them a person (corporate or unknown role)'),
           (6, 'no_officers', 'no officers on the stored officers page')
) AS k(position, coverage, meaning)
LEFT JOIN (
    SELECT c.company_number, coalesce(c.officers_truncated, false) AS truncated,
           CASE WHEN EXISTS (SELECT 1 FROM network_refresh n WHERE n.company_number = c.company_number)
                     THEN 'assessed'
                WHEN EXISTS (SELECT 1 FROM silver_officers o WHERE o.company_number = c.company_number
                             AND o.is_corporate IS FALSE AND o.is_active_officer AND o.officer_id IS NOT NULL)
                     THEN 'no_history'
                WHEN EXISTS (SELECT 1 FROM silver_officers o WHERE o.company_number = c.company_number
                             AND o.is_corporate IS FALSE AND o.is_active_officer)
                     THEN 'no_officer_id'
                WHEN EXISTS (SELECT 1 FROM silver_officers o WHERE o.company_number = c.company_number
                             AND o.is_corporate IS FALSE)
                     THEN 'no_active_human'
                WHEN EXISTS (SELECT 1 FROM silver_officers o WHERE o.company_number = c.company_number)
                     THEN 'no_human'
                ELSE 'no_officers' END AS coverage
    FROM silver_company_live c
) AS x USING (coverage)
GROUP BY k.position, k.coverage, k.meaning
ORDER BY k.position
