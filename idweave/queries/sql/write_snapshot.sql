-- The caregiver status table written and read back.
SELECT * FROM caregiver_staging
