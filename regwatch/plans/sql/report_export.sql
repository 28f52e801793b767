-- needs: gold_scoring, gold_star_refresh, dim_sic
-- query
SELECT f.company_number, d.company_name, d.company_status, d.company_type, d.post_town,
       d.date_of_creation, s.sic_description, f.risk_score, f.risk_tier, f.is_enriched, f.is_ai_extracted,
       f.f_accounts_overdue::INT AS flag_accounts_overdue,
       f.f_conf_stmt_overdue::INT AS flag_conf_overdue,
       f.f_strike_off::INT AS flag_strike_off,
       f.f_insolvency_history::INT AS flag_insolvency,
       f.f_dormant::INT AS flag_dormant,
       f.f_officer_turnover::INT AS flag_officer_turnover,
       f.f_network_risk_high::INT AS flag_network_high,
       f.f_network_risk_medium::INT AS flag_network_medium,
       f.f_going_concern::INT AS flag_going_concern,
       f.f_auditor_resignation::INT AS flag_auditor_resignation,
       f.f_related_party::INT AS flag_related_party
FROM gold_scoring f
LEFT JOIN gold_star_refresh d USING (company_number)
LEFT JOIN dim_sic s ON s.sic_code = d.sic_code
