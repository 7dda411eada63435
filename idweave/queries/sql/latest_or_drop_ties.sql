-- The single newest spool row per participant; tied participants dropped.
WITH r AS (
  SELECT PTCPNT_ID, DSBL_DTR_DT, CMBNED_DEGREE_DSBLTY, source_file,
         RANK() OVER (PARTITION BY PTCPNT_ID ORDER BY DSBL_DTR_DT DESC NULLS LAST) AS rnk
  FROM rating_updates
), n AS (SELECT * FROM r WHERE rnk = 1)
SELECT PTCPNT_ID, DSBL_DTR_DT, CMBNED_DEGREE_DSBLTY, source_file FROM n a
WHERE PTCPNT_ID IS NULL OR (SELECT count(*) FROM n b WHERE b.PTCPNT_ID = a.PTCPNT_ID) = 1
