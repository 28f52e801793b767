-- needs: extract_flags
-- One row per label row and flag with a known truth: the truth and the prediction.
SELECT x.flag, x.truth, coalesce(x.pred, false) AS pred
FROM extraction_labels l
LEFT JOIN extract_flags e USING (company_number)
CROSS JOIN LATERAL (VALUES
    ('going_concern', l.going_concern_true, e.going_concern),
    ('auditor_resignation', l.auditor_resignation_true, e.auditor_resignation),
    ('related_party', l.related_party_true, e.related_party)
) AS x(flag, truth, pred)
WHERE x.truth IS NOT NULL
