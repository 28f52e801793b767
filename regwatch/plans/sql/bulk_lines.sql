-- Register lines of BasicCompanyData*.csv files.
SELECT *
FROM register_rows
WHERE regexp_full_match(regexp_replace(source_file, '^.*/', ''), 'BasicCompanyData.*\.csv')
