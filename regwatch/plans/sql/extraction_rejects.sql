-- needs: classified_replies
-- query
SELECT company_number, model, requested_at, reason, reply
FROM classified_replies
WHERE reason IS NOT NULL
