-- Files each incremental job reads next: its folder and name rule, after its watermark.
WITH w AS (SELECT job, max(modification_time) AS m FROM run_history GROUP BY job)
SELECT 'crosswalk' AS job, path, modificationTime FROM landing_files
WHERE folder = 'link_log'
  AND (modificationTime > (SELECT m FROM w WHERE job = 'crosswalk')
       OR (SELECT m FROM w WHERE job = 'crosswalk') IS NULL)
UNION ALL
SELECT 'caregiver_status', path, modificationTime FROM landing_files
WHERE folder = 'caregiver' AND contains(path, 'csv')
  AND (modificationTime > (SELECT m FROM w WHERE job = 'caregiver_status')
       OR (SELECT m FROM w WHERE job = 'caregiver_status') IS NULL)
