-- needs: gold_scoring
-- query
SELECT company_number, company_name, company_status, sic_code, is_enriched,
       false AS is_ai_extracted, f_accounts_overdue, f_conf_stmt_overdue, f_strike_off,
       f_insolvency_history, f_dormant, f_officer_turnover, f_new_watched_sector,
       f_network_risk_high, f_network_risk_medium,
       false AS f_going_concern, false AS f_auditor_resignation, false AS f_related_party,
       score AS risk_score,
       CASE WHEN score >= 6 THEN 'High' WHEN score >= 3 THEN 'Medium'
            WHEN score >= 1 THEN 'Low' ELSE 'None' END AS risk_tier
FROM (
    SELECT *, CAST(risk_score - 3 * (f_going_concern::INT + f_auditor_resignation::INT)
                   - 2 * f_related_party::INT AS INTEGER) AS score
    FROM gold_scoring
)
