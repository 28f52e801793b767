-- needs: classified_replies
-- query
SELECT company_number, going_concern, going_concern_ev, auditor_resignation, auditor_resign_ev,
       related_party, related_party_ev, accounts_kind, model, extracted_at
FROM (
    SELECT company_number,
           CAST(json_extract_string(t, '$.going_concern.present') AS BOOLEAN) AS going_concern,
           json_extract_string(t, '$.going_concern.evidence') AS going_concern_ev,
           CAST(json_extract_string(t, '$.auditor_resignation.present') AS BOOLEAN) AS auditor_resignation,
           json_extract_string(t, '$.auditor_resignation.evidence') AS auditor_resign_ev,
           CAST(json_extract_string(t, '$.related_party.present') AS BOOLEAN) AS related_party,
           json_extract_string(t, '$.related_party.evidence') AS related_party_ev,
           coalesce(json_extract_string(t, '$.accounts_kind'), 'unknown') AS accounts_kind,
           model,
           requested_at AS extracted_at,
           row_number() OVER (PARTITION BY company_number ORDER BY requested_at DESC) AS rn
    FROM classified_replies
    WHERE reason IS NULL
) WHERE rn = 1
