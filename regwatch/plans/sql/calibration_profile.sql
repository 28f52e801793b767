-- needs: silver_officer_appointments, sample_directors
-- query
SELECT officer_id,
       count(DISTINCT linked_company_number) AS total_companies,
       count(DISTINCT CASE WHEN linked_company_status IN ('liquidation', 'receivership', 'administration',
                                'insolvency-proceedings', 'voluntary-arrangement')
                           THEN linked_company_number END) AS insolvent_companies,
       count(DISTINCT CASE WHEN linked_company_status = 'dissolved' THEN linked_company_number END)
           AS dissolved_companies,
       count(DISTINCT CASE WHEN linked_company_status IN ('dissolved', 'liquidation', 'receivership',
                                'administration', 'insolvency-proceedings', 'voluntary-arrangement')
                           THEN linked_company_number END) AS adverse_companies
FROM silver_officer_appointments
WHERE officer_id IN (SELECT officer_id FROM sample_directors)
GROUP BY officer_id
