-- needs: silver_refresh, silver_company_live
-- query
SELECT position, field, compared, agree, compared - agree AS disagree,
       (compared - agree) / nullif(compared, 0)::DOUBLE AS disagree_share
FROM (
    SELECT 1 AS position, 'active' AS field,
           count(*) FILTER (WHERE b.company_status IS NOT NULL AND l.live_status IS NOT NULL) AS compared,
           count(*) FILTER (WHERE b.company_status IS NOT NULL AND l.live_status IS NOT NULL
                            AND (b.company_status = 'Active') = (l.live_status = 'active')) AS agree
    FROM silver_refresh b JOIN silver_company_live l USING (company_number)
    UNION ALL
    SELECT 2, 'accounts_overdue',
           count(*) FILTER (WHERE b.accounts_overdue IS NOT NULL AND l.accounts_overdue IS NOT NULL),
           count(*) FILTER (WHERE b.accounts_overdue = l.accounts_overdue)
    FROM silver_refresh b JOIN silver_company_live l USING (company_number)
    UNION ALL
    SELECT 3, 'conf_stmt_overdue',
           count(*) FILTER (WHERE b.conf_stmt_overdue IS NOT NULL AND l.conf_stmt_overdue IS NOT NULL),
           count(*) FILTER (WHERE b.conf_stmt_overdue = l.conf_stmt_overdue)
    FROM silver_refresh b JOIN silver_company_live l USING (company_number)
    UNION ALL
    SELECT 4, 'accounts_due_date',
           count(*) FILTER (WHERE b.accounts_next_due IS NOT NULL AND l.accounts_due_on IS NOT NULL),
           count(*) FILTER (WHERE b.accounts_next_due = l.accounts_due_on)
    FROM silver_refresh b JOIN silver_company_live l USING (company_number)
    UNION ALL
    SELECT 5, 'conf_stmt_due_date',
           count(*) FILTER (WHERE b.conf_stmt_next_due IS NOT NULL AND l.conf_stmt_due IS NOT NULL),
           count(*) FILTER (WHERE b.conf_stmt_next_due = l.conf_stmt_due)
    FROM silver_refresh b JOIN silver_company_live l USING (company_number)
    UNION ALL
    SELECT 6, 'incorporation_date',
           count(*) FILTER (WHERE b.incorporation_date IS NOT NULL AND l.date_of_creation IS NOT NULL),
           count(*) FILTER (WHERE b.incorporation_date = l.date_of_creation)
    FROM silver_refresh b JOIN silver_company_live l USING (company_number)
    UNION ALL
    SELECT 7, 'company_name',
           count(*) FILTER (WHERE b.company_name IS NOT NULL AND l.company_name IS NOT NULL),
           count(*) FILTER (WHERE upper(b.company_name) = upper(trim(l.company_name, ' ')))
    FROM silver_refresh b JOIN silver_company_live l USING (company_number)
) AS m
ORDER BY position
