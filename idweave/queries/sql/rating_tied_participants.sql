-- Participants whose newest spool rows tie.
WITH ranked AS (
  SELECT *, RANK() OVER (PARTITION BY PTCPNT_ID ORDER BY DSBL_DTR_DT DESC NULLS LAST) AS rnk
  FROM rating_updates WHERE PTCPNT_ID IS NOT NULL
)
SELECT PTCPNT_ID, max(DSBL_DTR_DT) AS newest_date, count(*)::BIGINT AS tied_rows,
       count(DISTINCT CMBNED_DEGREE_DSBLTY)::BIGINT AS distinct_percentages
FROM ranked WHERE rnk = 1 GROUP BY PTCPNT_ID HAVING count(*) >= 2
