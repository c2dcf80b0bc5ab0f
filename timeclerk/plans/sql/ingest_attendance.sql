-- needs: classified
-- The attendance load's kept records.
SELECT * FROM classified
