-- needs: gold_scoring, extract_flags, latest_accounts, fetch_accounts_pdf, gold_star_refresh
-- query
SELECT reason, incorporation_year, count(*) AS companies,
       count(*) FILTER (WHERE going_concern) AS going_concern,
       count(*) FILTER (WHERE auditor_resignation) AS auditor_resignation,
       count(*) FILTER (WHERE related_party) AS related_party
FROM (
    SELECT g.company_number,
           CASE WHEN e.company_number IS NOT NULL THEN 'extracted'
                WHEN l.company_number IS NULL THEN 'no_accounts_document'
                WHEN p.company_number IS NULL THEN 'no_readable_pdf'
                ELSE 'not_extracted' END AS reason,
           CAST(year(d.date_of_creation) AS INTEGER) AS incorporation_year,
           e.going_concern, e.auditor_resignation, e.related_party
    FROM gold_scoring g
    LEFT JOIN extract_flags e USING (company_number)
    LEFT JOIN latest_accounts l USING (company_number)
    LEFT JOIN fetch_accounts_pdf p USING (company_number)
    LEFT JOIN gold_star_refresh d USING (company_number)
    WHERE g.is_enriched
)
GROUP BY reason, incorporation_year
