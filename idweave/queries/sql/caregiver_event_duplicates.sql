-- CRM record ids on two or more rows: rows, distinct versions and files.
SELECT Id, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM caregiver_events x WHERE x.Id = e.Id))::BIGINT AS versions,
       count(DISTINCT source_file)::BIGINT AS files
FROM caregiver_events e GROUP BY Id HAVING count(*) >= 2
