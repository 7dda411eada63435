-- Seed participants no crosswalk row resolves.
SELECT PTCPNT_VET_ID, count(*)::BIGINT AS seed_rows FROM rating_seed s
WHERE NOT EXISTS (SELECT 1 FROM identity_crosswalk x WHERE CASE WHEN regexp_full_match(trim(x.participant_id::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(x.participant_id::VARCHAR) AS BIGINT) END = s.PTCPNT_VET_ID)
GROUP BY PTCPNT_VET_ID
