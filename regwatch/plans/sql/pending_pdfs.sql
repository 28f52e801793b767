-- needs: latest_accounts, sample_numbers, fetch_accounts_pdf
-- query
SELECT * FROM latest_accounts
WHERE company_number IN (SELECT company_number FROM sample_numbers)
  AND company_number NOT IN (SELECT company_number FROM fetch_accounts_pdf)
ORDER BY filing_date DESC NULLS FIRST, company_number ASC
