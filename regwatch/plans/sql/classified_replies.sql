-- Model replies with their unfenced JSON (NULL unless valid JSON) and a reject reason (NULL when valid).
SELECT *,
       CASE WHEN error IS NOT NULL OR reply IS NULL THEN 'error'
            WHEN NOT coalesce(json_type(t) = 'OBJECT', false) THEN 'not_json'
            WHEN NOT (coalesce(json_type(t, '$.going_concern.present') = 'BOOLEAN', false)
                  AND coalesce(json_type(t, '$.auditor_resignation.present') = 'BOOLEAN', false)
                  AND coalesce(json_type(t, '$.related_party.present') = 'BOOLEAN', false)) THEN 'missing_flag'
       END AS reason
FROM (
    SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text END AS t
    FROM (
        SELECT *,
               regexp_replace(
                   regexp_replace(regexp_replace(regexp_replace(reply, '^\s+|\s+$', '', 'g'),
                                                 '^```[^\n]*(\n|$)', ''), '```$', ''),
                   '^\s+|\s+$', '', 'g') AS text
        FROM model_replies
    )
)
