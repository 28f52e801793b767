-- needs: sample_numbers, enrich_companies, fetch_accounts_pdf, extract_flags
-- query
SELECT DISTINCT table_name, company_number FROM (
    SELECT 'company_enrichment' AS table_name, company_number FROM enrich_companies
    UNION ALL
    SELECT 'accounts_pdfs', company_number FROM fetch_accounts_pdf
    UNION ALL
    SELECT 'ai_extracted_flags', company_number FROM extract_flags
) WHERE company_number NOT IN (SELECT company_number FROM sample_numbers)
