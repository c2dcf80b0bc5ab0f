-- needs: punches
-- Accepted punches.
SELECT * FROM punches
