-- Caregiver status table per status, with rows still eligible on 2024-02-01.
SELECT Status, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE Status IN ('Approved', 'Pending Revocation/Discharge')
                        OR Status_Termination_Date IS NULL
                        OR Status_Termination_Date >= DATE '2024-02-01')::BIGINT AS eligible_rows,
       count(DISTINCT EDIPI)::BIGINT AS edipis
FROM caregiver_staging GROUP BY Status
