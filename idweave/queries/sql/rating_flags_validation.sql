-- Flag-extract rows failing a validation rule, one row per rule.
SELECT PARTICIPANT_ID, SSN_NBR, COMBND_DEGREE_PCT, PT_35_FLAG, 'missing participant' AS reason
FROM rating_flags WHERE PARTICIPANT_ID IS NULL
UNION ALL
SELECT PARTICIPANT_ID, SSN_NBR, COMBND_DEGREE_PCT, PT_35_FLAG, 'participant not canonical'
FROM rating_flags WHERE PARTICIPANT_ID IS NOT NULL AND NOT regexp_full_match(PARTICIPANT_ID, '0|[1-9][0-9]*')
UNION ALL
SELECT PARTICIPANT_ID, SSN_NBR, COMBND_DEGREE_PCT, PT_35_FLAG, 'bad percentage'
FROM rating_flags WHERE COMBND_DEGREE_PCT < 0 OR COMBND_DEGREE_PCT > 100 OR COMBND_DEGREE_PCT % 10 <> 0
UNION ALL
SELECT PARTICIPANT_ID, SSN_NBR, COMBND_DEGREE_PCT, PT_35_FLAG, 'bad flag'
FROM rating_flags WHERE PT_35_FLAG IS NULL OR PT_35_FLAG NOT IN ('Y', 'N')
