-- needs: sample_numbers, bulk_lines, enrich_companies
-- query
SELECT company_number FROM sample_numbers
WHERE company_number IN (SELECT companynumber FROM bulk_lines)
  AND company_number NOT IN (SELECT company_number FROM enrich_companies)
ORDER BY company_number
