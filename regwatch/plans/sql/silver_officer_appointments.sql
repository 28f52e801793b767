-- needs: latest_pages, walked_pages, stored_histories
-- query
SELECT h.officer_id, h.officer_name,
       json_extract_string(i, '$.appointed_to.company_number') AS linked_company_number,
       json_extract_string(i, '$.appointed_to.company_name') AS linked_company_name,
       json_extract_string(i, '$.appointed_to.company_status') AS linked_company_status,
       json_extract_string(i, '$.officer_role') AS officer_role,
       CASE WHEN regexp_full_match(json_extract_string(i, '$.appointed_on'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(i, '$.appointed_on'), '%Y-%m-%d') AS DATE) END AS appointed_on,
       CASE WHEN regexp_full_match(json_extract_string(i, '$.resigned_on'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(i, '$.resigned_on'), '%Y-%m-%d') AS DATE) END AS resigned_on
FROM (
    SELECT w.officer_id, unnest(json_extract(p.body, '$.items[*]')) AS i
    FROM walked_pages w
    JOIN latest_pages p USING (officer_id, start_index)
    WHERE p.status = 200 AND json_type(p.body, '$.items') = 'ARRAY'
) x
JOIN stored_histories h USING (officer_id)
WHERE h.first_status = 200
