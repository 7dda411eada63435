-- Rating rows created since 2023-12-01 UTC.
SELECT * FROM rating_staging WHERE SDP_Event_Created_Timestamp >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
