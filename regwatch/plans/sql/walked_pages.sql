-- needs: latest_pages
-- Pages reached from start 0, each next start = start + items, until a stop.
SELECT officer_id, start_index, status, n_items,
       CASE WHEN status = 200 THEN n_items ELSE 0 END AS fetched,
       total_results AS total,
       status <> 200 OR n_items = 0
         OR coalesce((CASE WHEN status = 200 THEN n_items ELSE 0 END) >= total_results, false) AS stop
FROM latest_pages
WHERE start_index = 0
UNION ALL
SELECT p.officer_id, p.start_index, p.status, p.n_items,
       w.fetched + CASE WHEN p.status = 200 THEN p.n_items ELSE 0 END,
       w.total,
       p.status <> 200 OR p.n_items = 0
         OR coalesce(w.fetched + (CASE WHEN p.status = 200 THEN p.n_items ELSE 0 END) >= w.total, false)
FROM walked_pages w
JOIN latest_pages p
  ON p.officer_id = w.officer_id
 AND p.start_index = w.start_index + CASE WHEN w.status = 200 THEN w.n_items ELSE 0 END
WHERE NOT w.stop
