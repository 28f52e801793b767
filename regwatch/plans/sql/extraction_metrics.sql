-- needs: case_counts
-- query
SELECT flag, cases, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       recall >= 0.85 AND precision >= 0.70 AS passes
FROM (
    SELECT flag, CAST(cases AS BIGINT) AS cases, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
           CAST(fn AS BIGINT) AS fn,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
    FROM (SELECT * FROM case_counts
          UNION ALL
          SELECT 'micro', sum(cases), sum(tp), sum(fp), sum(fn) FROM case_counts)
)
