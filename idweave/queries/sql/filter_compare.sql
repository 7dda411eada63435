-- Spool rows decided after 2023-01-01 with a percentage of at least 50.
SELECT PTCPNT_ID, DSBL_DTR_DT, CMBNED_DEGREE_DSBLTY FROM rating_updates
WHERE DSBL_DTR_DT > 20230101 AND CMBNED_DEGREE_DSBLTY >= 50
