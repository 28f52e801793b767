-- needs: sample_directors, silver_officer_appointments, calibration_profile, network_refresh
-- query
SELECT (SELECT count(*) FROM sample_directors) AS sample_active_directors,
       (SELECT count(DISTINCT officer_id) FROM silver_officer_appointments) AS directors_in_appt_history,
       (SELECT count(*) FROM calibration_profile) AS assessed_directors,
       (SELECT count(*) FROM network_refresh) AS assessable_companies
