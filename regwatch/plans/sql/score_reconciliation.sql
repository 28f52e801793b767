-- needs: report_export, gold_scoring
-- query
SELECT CAST(r.risk_score - (3 * (r.flag_accounts_overdue + r.flag_strike_off + r.flag_insolvency
                                 + r.flag_network_high + r.flag_going_concern + r.flag_auditor_resignation)
                            + 2 * (r.flag_conf_overdue + r.flag_dormant + r.flag_officer_turnover
                                   + r.flag_network_medium + r.flag_related_party)) AS INTEGER) AS gap,
       count(*) AS companies,
       count(*) FILTER (WHERE g.f_new_watched_sector) AS watched
FROM report_export r
LEFT JOIN gold_scoring g USING (company_number)
GROUP BY 1
ORDER BY 1
