-- Seed participants with literal and placeholder columns.
SELECT PTCPNT_VET_ID, 'SCD' AS Batch_CD, CAST(NULL AS VARCHAR) AS Individual_Unemployability,
       CAST(NULL AS INTEGER) AS placeholder_int, TIMESTAMPTZ '2023-11-29 00:00:00+00' AS SDP_Event_Created_Timestamp
FROM rating_seed
