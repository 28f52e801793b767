-- needs: fetch_accounts_pdf
-- query
SELECT company_number, filing_date, accounts_type, size_bytes
FROM fetch_accounts_pdf
WHERE pdf_bytes IS NOT NULL AND octet_length(pdf_bytes) >= 1
ORDER BY company_number
