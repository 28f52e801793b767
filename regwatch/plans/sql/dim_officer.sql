-- needs: silver_officers, director_network_risk
-- query
SELECT o.officer_id, o.officer_name, o.nationality, o.dob_year, o.dob_month, o.appointments_in_book,
       d.insolvent_companies, d.classification AS network_classification
FROM (
    SELECT officer_id, max(officer_name) AS officer_name, max(nationality) AS nationality,
           max(dob_year) AS dob_year, max(dob_month) AS dob_month,
           count(DISTINCT company_number) AS appointments_in_book
    FROM silver_officers
    WHERE is_corporate = false AND officer_id IS NOT NULL
    GROUP BY officer_id
) o
LEFT JOIN director_network_risk d USING (officer_id)
