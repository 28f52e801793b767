-- needs: enrich_companies
-- query
SELECT company_number, filing_date, accounts_type, doc_url
FROM (
    SELECT *, row_number() OVER (PARTITION BY company_number
                                 ORDER BY filing_date DESC NULLS FIRST, doc_url ASC) AS rn
    FROM (
        SELECT company_number,
               CASE WHEN regexp_full_match(json_extract_string(i, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(json_extract_string(i, '$.date'), '%Y-%m-%d') AS DATE) END AS filing_date,
               json_extract_string(i, '$.description') AS accounts_type,
               json_extract_string(i, '$.links.document_metadata') AS doc_url,
               json_extract_string(i, '$.category') AS category
        FROM (
            SELECT company_number, unnest(json_extract(filing_history, '$.items[*]')) AS i
            FROM enrich_companies
            WHERE json_type(filing_history, '$.items') = 'ARRAY'
        )
    )
    WHERE category = 'accounts' AND doc_url IS NOT NULL
) WHERE rn = 1
