-- query
SELECT company_number,
       max(CASE WHEN endpoint = 'profile' THEN payload END) AS profile,
       max(CASE WHEN endpoint = 'officers' THEN payload END) AS officers,
       max(CASE WHEN endpoint = 'filing_history' THEN payload END) AS filing_history,
       max(fetched_at) AS fetched_at
FROM (
    SELECT company_number, endpoint, status, fetched_at,
           CASE WHEN status = 200 THEN body ELSE 'null' END AS payload,
           row_number() OVER (PARTITION BY company_number, endpoint ORDER BY fetched_at DESC) AS rn
    FROM company_responses
    WHERE endpoint IN ('profile', 'officers', 'filing_history')
) WHERE rn = 1
GROUP BY company_number
HAVING count(*) FILTER (WHERE status IN (200, 404)) = 3
