-- needs: bulk_lines
-- query
SELECT company_number, company_name, company_status, postcode_key, post_town,
       incorporation_date, accounts_next_due, conf_stmt_next_due, sic_code, sic_text, is_active,
       accounts_next_due < DATE '2026-10-01' AND is_active AS accounts_overdue,
       conf_stmt_next_due < DATE '2026-10-01' AND is_active AS conf_stmt_overdue
FROM (
    SELECT companynumber AS company_number,
           trim(companyname, ' ') AS company_name,
           companystatus AS company_status,
           coalesce(upper(regexp_replace(regaddress_postcode, '\s', '', 'g')), '') AS postcode_key,
           regaddress_posttown AS post_town,
           CASE WHEN regexp_full_match(incorporationdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(incorporationdate, '%d/%m/%Y') AS DATE) END AS incorporation_date,
           CASE WHEN regexp_full_match(accounts_nextduedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(accounts_nextduedate, '%d/%m/%Y') AS DATE) END AS accounts_next_due,
           CASE WHEN regexp_full_match(confstmtnextduedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(confstmtnextduedate, '%d/%m/%Y') AS DATE) END AS conf_stmt_next_due,
           nullif(split_part(siccode_sictext_1, ' - ', 1), '') AS sic_code,
           siccode_sictext_1 AS sic_text,
           companystatus = 'Active' AS is_active
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY companynumber
            ORDER BY source_file DESC NULLS LAST, companyname DESC NULLS LAST,
                     companystatus DESC NULLS LAST, incorporationdate DESC NULLS LAST,
                     accounts_nextduedate DESC NULLS LAST, confstmtnextduedate DESC NULLS LAST,
                     siccode_sictext_1 DESC NULLS LAST, regaddress_postcode DESC NULLS LAST,
                     regaddress_posttown DESC NULLS LAST) AS rn
        FROM bulk_lines
        WHERE companynumber IS NOT NULL
    ) WHERE rn = 1
)
