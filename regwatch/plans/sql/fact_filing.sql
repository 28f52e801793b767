-- needs: silver_filings
-- query
SELECT * FROM silver_filings WHERE filing_date IS NOT NULL
