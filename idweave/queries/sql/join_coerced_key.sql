-- Spool participants matched to crosswalk participant ids compared as integers.
SELECT u.PTCPNT_ID, x.participant_id, x.MVIPersonICN
FROM (SELECT DISTINCT PTCPNT_ID FROM rating_updates) u
JOIN identity_crosswalk x ON u.PTCPNT_ID = CASE WHEN regexp_full_match(trim(x.participant_id::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(x.participant_id::VARCHAR) AS BIGINT) END
