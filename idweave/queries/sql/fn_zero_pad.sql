-- Flag percentages as three-character text.
SELECT PARTICIPANT_ID, COMBND_DEGREE_PCT, substr(lpad(COMBND_DEGREE_PCT::VARCHAR, 3, '0'), 1, 3) AS padded
FROM rating_flags
