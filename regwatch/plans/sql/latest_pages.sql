-- The latest attempt of each officer page, with its item count and total. A page is
-- settled when it was not found, or was found and holds a JSON object.
SELECT officer_id, officer_name, start_index, status, body, fetched_at,
       CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') ELSE 0 END AS n_items,
       status = 404 OR (status = 200 AND json_valid(body) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false))
           AS settled,
       TRY_CAST(json_extract_string(body, '$.total_results') AS INTEGER) AS total_results
FROM (
    SELECT *, row_number() OVER (PARTITION BY officer_id, start_index ORDER BY fetched_at DESC) AS rn
    FROM appointment_pages
) WHERE rn = 1
