-- needs: stored_histories
-- Officers that have a row in the officer appointments table.
SELECT officer_id FROM stored_histories
