-- needs: labelled_cases
-- Confusion counts per flag, then summed over the flags as 'micro'.
SELECT f.flag,
       count(c.flag) AS cases,
       count(*) FILTER (WHERE c.truth AND c.pred) AS tp,
       count(*) FILTER (WHERE NOT c.truth AND c.pred) AS fp,
       count(*) FILTER (WHERE c.truth AND NOT c.pred) AS fn
FROM (VALUES ('going_concern'), ('auditor_resignation'), ('related_party')) AS f(flag)
LEFT JOIN labelled_cases c USING (flag)
GROUP BY f.flag
