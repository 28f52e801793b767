-- needs: director_variant_counts
-- query
SELECT 'v1' AS rule, v1 AS flagged, CAST(NULL AS BIGINT) AS high, CAST(NULL AS BIGINT) AS medium, base,
       CASE WHEN base > 0 THEN floor((2000 * v1 + base) / (2 * base)) / 10.0 END AS pct
FROM director_variant_counts
UNION ALL SELECT 'v2', v2, NULL, NULL, base, NULL FROM director_variant_counts
UNION ALL SELECT 'isolation', isolation, NULL, NULL, base, NULL FROM director_variant_counts
UNION ALL SELECT 'v3', v3, v3_high, v3_medium, base, NULL FROM director_variant_counts
