-- Crosswalk ledger after a run on 2024-02-01: earlier rows plus the run's row.
WITH w AS (SELECT max(modification_time) AS m FROM run_history WHERE job = 'crosswalk')
SELECT run_date, number_of_files::BIGINT AS number_of_buckets,
       modification_time::BIGINT AS latest_modification_time
FROM run_history
WHERE job = 'crosswalk' AND run_date <> DATE '2024-02-01'
UNION ALL
SELECT DATE '2024-02-01',
       (SELECT count(*) FROM landing_files, w WHERE folder = 'link_log' AND modificationTime > w.m)::BIGINT,
       (SELECT max(modificationTime) FROM landing_files WHERE folder = 'link_log')::BIGINT
