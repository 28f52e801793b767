-- needs: report_export
-- query
SELECT s.selection,
       count(r.company_number) AS total_companies,
       (SELECT count(*) FROM report_export WHERE risk_tier = 'High') AS high_risk,
       (SELECT count(*) FROM report_export WHERE risk_tier = 'Medium') AS medium_risk,
       CASE WHEN count(r.company_number) = 0 THEN NULL
            ELSE (SELECT count(*) FROM report_export WHERE risk_tier = 'High') / count(r.company_number) END
           AS pct_high_risk,
       count(r.company_number) FILTER (WHERE r.flag_going_concern = 1 OR r.flag_auditor_resignation = 1
                                          OR r.flag_related_party = 1) AS ai_flagged_companies
FROM (VALUES ('all'), ('High'), ('Medium'), ('Low'), ('None')) AS s(selection)
LEFT JOIN report_export r ON s.selection = 'all' OR r.risk_tier = s.selection
GROUP BY s.selection
