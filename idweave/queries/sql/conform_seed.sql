-- The seed with a declared type per column.
SELECT case_number, person_icn, veteran_icn, applicant_type, caregiver_status,
       CAST(dispositioned_date AS DATE) AS dispositioned_date,
       CAST(benefits_end_date AS DATE) AS benefits_end_date
FROM caregiver_seed
