-- needs: gold_scoring
-- query
SELECT flag, is_enriched, companies, flagged, flagged / companies AS rate,
       sqrt((flagged / companies) * (1 - flagged / companies) / companies) AS std_error
FROM (
    SELECT x.flag, g.is_enriched, count(*) AS companies, count(*) FILTER (WHERE x.v) AS flagged
    FROM gold_scoring g
    CROSS JOIN LATERAL (VALUES
        ('f_accounts_overdue', g.f_accounts_overdue), ('f_conf_stmt_overdue', g.f_conf_stmt_overdue),
        ('f_strike_off', g.f_strike_off), ('f_insolvency_history', g.f_insolvency_history),
        ('f_dormant', g.f_dormant), ('f_officer_turnover', g.f_officer_turnover),
        ('f_new_watched_sector', g.f_new_watched_sector), ('f_network_risk_high', g.f_network_risk_high),
        ('f_network_risk_medium', g.f_network_risk_medium), ('f_going_concern', g.f_going_concern),
        ('f_auditor_resignation', g.f_auditor_resignation), ('f_related_party', g.f_related_party)
    ) AS x(flag, v)
    GROUP BY x.flag, g.is_enriched
)
