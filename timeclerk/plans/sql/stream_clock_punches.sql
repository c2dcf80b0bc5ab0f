-- needs: punches
-- The stream's final table equals the batch punch load.
SELECT * FROM punches
