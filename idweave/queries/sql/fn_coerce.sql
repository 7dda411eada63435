-- Explicit casts of integer dates and ids.
SELECT PTCPNT_ID, DSBL_DTR_DT::VARCHAR AS decision_text, PTCPNT_ID::VARCHAR AS participant_text,
       try_strptime(DSBL_DTR_DT::VARCHAR, '%Y%m%d') AS decision_time
FROM rating_updates
