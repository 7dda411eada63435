-- Spool rows failing a validation rule, one row per rule.
SELECT PTCPNT_ID, DSBL_DTR_DT, CMBNED_DEGREE_DSBLTY, source_file, 'missing participant' AS reason
FROM rating_updates WHERE PTCPNT_ID IS NULL
UNION ALL
SELECT PTCPNT_ID, DSBL_DTR_DT, CMBNED_DEGREE_DSBLTY, source_file, 'bad decision date'
FROM rating_updates
WHERE DSBL_DTR_DT IS NULL OR DSBL_DTR_DT < 19000101 OR DSBL_DTR_DT > 20991231
   OR try_strptime(DSBL_DTR_DT::VARCHAR, '%Y%m%d') IS NULL
UNION ALL
SELECT PTCPNT_ID, DSBL_DTR_DT, CMBNED_DEGREE_DSBLTY, source_file, 'bad percentage'
FROM rating_updates WHERE CMBNED_DEGREE_DSBLTY < 0 OR CMBNED_DEGREE_DSBLTY > 100
