-- Staging rows without three columns.
SELECT * EXCLUDE (PT_Indicator, Individual_Unemployability, Status_Last_Update) FROM caregiver_staging
