-- needs: latest_pages, walked_pages
-- Officers with a stored history: every walked page settled.
SELECT w.officer_id,
       max(CASE WHEN w.start_index = 0 THEN p.officer_name END) AS officer_name,
       max(CASE WHEN w.start_index = 0 THEN w.status END) AS first_status,
       max(w.total) AS total_results,
       max(w.fetched) AS fetched,
       max(p.fetched_at) AS fetched_at
FROM walked_pages w
JOIN latest_pages p USING (officer_id, start_index)
GROUP BY w.officer_id
HAVING bool_and(coalesce(p.settled, false))
