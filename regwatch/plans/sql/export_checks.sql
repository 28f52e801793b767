-- needs: report_export, director_risk_masked
-- query
SELECT (SELECT count(*) FROM director_risk_masked
        WHERE NOT coalesce(regexp_full_match(director, 'DIR-[0-9A-F]{8}'), false)) AS bad_aliases,
       (SELECT count(*) FROM report_export WHERE is_enriched) AS enriched_companies,
       (SELECT count(*) FROM report_export WHERE is_ai_extracted) AS ai_extracted_companies,
       (SELECT count(*) FROM director_risk_masked WHERE classification <> 'none') AS flagged_directors,
       (SELECT count(*) FROM report_export WHERE flag_network_high = 1 OR flag_network_medium = 1)
           AS network_flagged_companies
