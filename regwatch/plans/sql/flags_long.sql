-- needs: gold_scoring, gold_star_refresh
-- query
SELECT company_number, company_name, risk_tier, e.value[1] AS flag_name, e.value[2] AS flag_severity
FROM (
    UNPIVOT (SELECT company_number, risk_tier, COLUMNS('^f_') FROM gold_scoring)
    ON COLUMNS('^f_') INTO NAME flag VALUE fires
) AS flags
JOIN (
    SELECT unnest(map_entries(MAP {
        'f_accounts_overdue': ['Accounts overdue', 'High'],
        'f_conf_stmt_overdue': ['Confirmation overdue', 'Medium'],
        'f_strike_off': ['Strike-off proposed', 'High'],
        'f_insolvency_history': ['Insolvency history', 'High'],
        'f_dormant': ['Dormant', 'Medium'],
        'f_officer_turnover': ['Officer turnover', 'Medium'],
        'f_network_risk_high': ['Network risk (high)', 'High'],
        'f_network_risk_medium': ['Network risk (medium)', 'Medium'],
        'f_going_concern': ['Going concern (AI)', 'High'],
        'f_auditor_resignation': ['Auditor resignation (AI)', 'High'],
        'f_related_party': ['Related party (AI)', 'Medium']
    })) AS e
) AS labels ON e.key = flag
LEFT JOIN gold_star_refresh USING (company_number)
WHERE fires
