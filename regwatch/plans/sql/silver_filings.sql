-- needs: enrich_companies
-- query
SELECT company_number,
       CASE WHEN regexp_full_match(json_extract_string(i, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(i, '$.date'), '%Y-%m-%d') AS DATE) END AS filing_date,
       json_extract_string(i, '$.type') AS filing_type,
       json_extract_string(i, '$.category') AS filing_category,
       json_extract_string(i, '$.subcategory') AS filing_subcategory,
       json_extract_string(i, '$.description') AS filing_description
FROM (
    SELECT company_number, unnest(json_extract(filing_history, '$.items[*]')) AS i
    FROM enrich_companies
    WHERE json_type(filing_history, '$.items') = 'ARRAY'
)
