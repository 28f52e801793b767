-- needs: enrich_companies
-- query
SELECT company_number, officer_name, officer_role, person_number,
       nullif(split_part(link, '/', 3), '') AS officer_id,
       starts_with(officer_role, 'corporate-') AS is_corporate,
       appointed_on, appointed_before,
       coalesce(appointed_on, appointed_before) AS appointed_effective,
       resigned_on,
       resigned_raw IS NULL AS is_active_officer,
       CASE WHEN pre_1992 IS NULL THEN false WHEN pre_1992 = 'true' THEN true
            WHEN pre_1992 = 'false' THEN false END AS is_pre_1992,
       CASE WHEN regexp_full_match(dob_month, '-?[0-9]+') THEN TRY_CAST(dob_month AS INTEGER) END AS dob_month,
       CASE WHEN regexp_full_match(dob_year, '-?[0-9]+') THEN TRY_CAST(dob_year AS INTEGER) END AS dob_year,
       nationality, country_of_residence, officer_postcode
FROM (
    SELECT company_number,
           json_extract_string(i, '$.name') AS officer_name,
           json_extract_string(i, '$.officer_role') AS officer_role,
           json_extract_string(i, '$.person_number') AS person_number,
           json_extract_string(i, '$.links.officer.appointments') AS link,
           CASE WHEN regexp_full_match(json_extract_string(i, '$.appointed_on'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(i, '$.appointed_on'), '%Y-%m-%d') AS DATE) END AS appointed_on,
           CASE WHEN regexp_full_match(json_extract_string(i, '$.appointed_before'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(i, '$.appointed_before'), '%Y-%m-%d') AS DATE) END AS appointed_before,
           CASE WHEN regexp_full_match(json_extract_string(i, '$.resigned_on'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(i, '$.resigned_on'), '%Y-%m-%d') AS DATE) END AS resigned_on,
           json_extract_string(i, '$.resigned_on') AS resigned_raw,
           json_extract_string(i, '$.is_pre_1992_appointment') AS pre_1992,
           json_extract_string(i, '$.date_of_birth.month') AS dob_month,
           json_extract_string(i, '$.date_of_birth.year') AS dob_year,
           json_extract_string(i, '$.nationality') AS nationality,
           json_extract_string(i, '$.country_of_residence') AS country_of_residence,
           json_extract_string(i, '$.address.postal_code') AS officer_postcode
    FROM (
        SELECT company_number, unnest(json_extract(officers, '$.items[*]')) AS i
        FROM enrich_companies
        WHERE json_type(officers, '$.items') = 'ARRAY'
    )
)
