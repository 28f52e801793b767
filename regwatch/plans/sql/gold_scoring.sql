-- needs: silver_refresh, silver_company_live, officer_turnover, network_refresh, extract_flags
-- query
SELECT company_number, company_name, company_status, sic_code, is_enriched, is_ai_extracted,
       f_accounts_overdue, f_conf_stmt_overdue, f_strike_off, f_insolvency_history, f_dormant,
       f_officer_turnover, f_new_watched_sector, f_network_risk_high, f_network_risk_medium,
       f_going_concern, f_auditor_resignation, f_related_party,
       risk_score,
       CASE WHEN risk_score >= 6 THEN 'High' WHEN risk_score >= 3 THEN 'Medium'
            WHEN risk_score >= 1 THEN 'Low' ELSE 'None' END AS risk_tier
FROM (
    SELECT *,
           CAST(3 * (f_accounts_overdue::INT + f_strike_off::INT + f_insolvency_history::INT
                     + f_network_risk_high::INT + f_going_concern::INT + f_auditor_resignation::INT)
                + 2 * (f_conf_stmt_overdue::INT + f_dormant::INT + f_officer_turnover::INT
                       + f_network_risk_medium::INT + f_related_party::INT)
                + f_new_watched_sector::INT AS INTEGER) AS risk_score
    FROM (
        SELECT c.company_number, c.company_name, c.company_status, c.sic_code,
               l.company_number IS NOT NULL AS is_enriched,
               a.company_number IS NOT NULL AS is_ai_extracted,
               coalesce(coalesce(l.accounts_overdue, c.accounts_overdue), false) AS f_accounts_overdue,
               coalesce(coalesce(l.conf_stmt_overdue, c.conf_stmt_overdue), false) AS f_conf_stmt_overdue,
               coalesce(l.live_status = 'active-proposal-to-strike-off', false) AS f_strike_off,
               coalesce(l.has_insolvency_history OR l.has_been_liquidated, false) AS f_insolvency_history,
               coalesce(l.company_type = 'dormant', false) AS f_dormant,
               coalesce(t.recent_officer_changes >= 3, false) AS f_officer_turnover,
               coalesce(coalesce(l.date_of_creation, c.incorporation_date) >= DATE '2025-10-01'
                        AND c.sic_code IN ('64999', '68209', '82990', '96090', '64209'), false)
                   AS f_new_watched_sector,
               coalesce(n.network_risk_level = 3, false) AS f_network_risk_high,
               coalesce(n.network_risk_level = 2, false) AS f_network_risk_medium,
               coalesce(a.going_concern, false) AS f_going_concern,
               coalesce(a.auditor_resignation, false) AS f_auditor_resignation,
               coalesce(a.related_party, false) AS f_related_party
        FROM silver_refresh c
        LEFT JOIN silver_company_live l USING (company_number)
        LEFT JOIN officer_turnover t USING (company_number)
        LEFT JOIN network_refresh n USING (company_number)
        LEFT JOIN extract_flags a USING (company_number)
    )
)
