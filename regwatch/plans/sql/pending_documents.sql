-- needs: latest_accounts
-- query
SELECT * FROM latest_accounts
WHERE company_number NOT IN (SELECT company_number FROM document_responses)
ORDER BY filing_date DESC NULLS FIRST, company_number ASC
