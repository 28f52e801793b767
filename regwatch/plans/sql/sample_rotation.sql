-- needs: hash_sample, enrich_companies
-- query
SELECT coalesce(s.company_number, e.company_number) AS company_number,
       CASE WHEN s.company_number IS NOT NULL AND e.company_number IS NOT NULL THEN 'keep'
            WHEN s.company_number IS NOT NULL THEN 'fetch' ELSE 'drop' END AS action,
       s.sample_rank
FROM hash_sample s
FULL OUTER JOIN (SELECT DISTINCT company_number FROM enrich_companies) e USING (company_number)
