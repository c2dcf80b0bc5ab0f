-- needs: classified
-- The stream's final table equals the batch attendance load.
SELECT * FROM classified
