-- query
SELECT company_number, filing_date, description AS accounts_type, content AS pdf_bytes,
       CAST(octet_length(content) AS INTEGER) AS size_bytes, fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY company_number ORDER BY fetched_at DESC) AS rn
    FROM document_responses
    WHERE content_type = 'application/pdf' AND status = 200
      AND octet_length(content) >= 4 AND substr(hex(content), 1, 8) = '25504446'
) WHERE rn = 1
