-- Per job: watermark, last run date, distinct runs and files read.
SELECT job, max(modification_time)::BIGINT AS watermark, max(run_date) AS last_run_date,
       count(*)::BIGINT AS runs, sum(number_of_files)::BIGINT AS files_read
FROM (SELECT DISTINCT * FROM run_history) GROUP BY job
