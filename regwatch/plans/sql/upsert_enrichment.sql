-- needs: enrichment_before_cutoff, enrichment_from_cutoff
-- query
SELECT * FROM enrichment_from_cutoff
UNION ALL
SELECT * FROM enrichment_before_cutoff
WHERE company_number NOT IN (SELECT company_number FROM enrichment_from_cutoff)
