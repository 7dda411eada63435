-- The seed under its workbook column names.
SELECT case_number, person_icn AS "Person ICN", veteran_icn AS "Case Details: Veteran ICN",
       applicant_type AS "Applicant Type", caregiver_status AS "Caregiver Status",
       dispositioned_date AS "Dispositioned Date", benefits_end_date AS "Benefits End Date"
FROM caregiver_seed
