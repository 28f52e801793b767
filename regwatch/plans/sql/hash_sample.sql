-- needs: bulk_lines
-- query
SELECT company_number, CAST(row_number() OVER (ORDER BY digest, company_number) AS INTEGER) AS sample_rank
FROM (SELECT DISTINCT companynumber AS company_number, md5(companynumber || 'sample-seed-v1') AS digest
      FROM bulk_lines)
ORDER BY digest, company_number
LIMIT 300
