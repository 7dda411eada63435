-- Caregiver status rows created or updated at or after 2023-12-01 UTC.
SELECT * FROM caregiver_staging WHERE SDP_Event_Created_Timestamp >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
