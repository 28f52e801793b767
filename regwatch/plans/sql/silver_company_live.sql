-- needs: enrich_companies
-- query
SELECT company_number, company_name, live_status, company_type,
       CASE WHEN regexp_full_match(due_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(due_on, '%Y-%m-%d') AS DATE) END AS accounts_due_on,
       CASE accounts_overdue WHEN 'true' THEN true WHEN 'false' THEN false END AS accounts_overdue,
       last_accounts_type,
       CASE WHEN regexp_full_match(next_due, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(next_due, '%Y-%m-%d') AS DATE) END AS conf_stmt_due,
       CASE conf_overdue WHEN 'true' THEN true WHEN 'false' THEN false END AS conf_stmt_overdue,
       CASE insolvency WHEN 'true' THEN true WHEN 'false' THEN false END AS has_insolvency_history,
       CASE charges WHEN 'true' THEN true WHEN 'false' THEN false END AS has_charges,
       CASE liquidated WHEN 'true' THEN true WHEN 'false' THEN false END AS has_been_liquidated,
       CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(created, '%Y-%m-%d') AS DATE) END AS date_of_creation,
       CASE WHEN regexp_full_match(active_count, '-?[0-9]+') THEN TRY_CAST(active_count AS INTEGER) END AS active_officer_count,
       CASE WHEN regexp_full_match(resigned_count, '-?[0-9]+') THEN TRY_CAST(resigned_count AS INTEGER) END AS resigned_officer_count,
       CASE WHEN regexp_full_match(total_results, '-?[0-9]+') THEN TRY_CAST(total_results AS INTEGER) END AS total_officer_count,
       (CASE WHEN regexp_full_match(total_results, '-?[0-9]+') THEN TRY_CAST(total_results AS INTEGER) END)
         > (CASE WHEN regexp_full_match(items_per_page, '-?[0-9]+') THEN TRY_CAST(items_per_page AS INTEGER) END)
         AS officers_truncated,
       fetched_at
FROM (
    SELECT company_number, fetched_at,
           json_extract_string(profile, '$.company_name') AS company_name,
           json_extract_string(profile, '$.company_status') AS live_status,
           json_extract_string(profile, '$.type') AS company_type,
           json_extract_string(profile, '$.accounts.next_accounts.due_on') AS due_on,
           json_extract_string(profile, '$.accounts.next_accounts.overdue') AS accounts_overdue,
           json_extract_string(profile, '$.accounts.last_accounts.type') AS last_accounts_type,
           json_extract_string(profile, '$.confirmation_statement.next_due') AS next_due,
           json_extract_string(profile, '$.confirmation_statement.overdue') AS conf_overdue,
           json_extract_string(profile, '$.has_insolvency_history') AS insolvency,
           json_extract_string(profile, '$.has_charges') AS charges,
           json_extract_string(profile, '$.has_been_liquidated') AS liquidated,
           json_extract_string(profile, '$.date_of_creation') AS created,
           json_extract_string(officers, '$.active_count') AS active_count,
           json_extract_string(officers, '$.resigned_count') AS resigned_count,
           json_extract_string(officers, '$.total_results') AS total_results,
           json_extract_string(officers, '$.items_per_page') AS items_per_page
    FROM enrich_companies
)
