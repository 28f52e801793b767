-- needs: flags_long
-- query
SELECT flag_name, count(company_number) AS companies
FROM flags_long
GROUP BY flag_name
ORDER BY companies DESC, flag_name ASC
