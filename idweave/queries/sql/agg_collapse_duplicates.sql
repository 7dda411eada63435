-- Distinct caregiver event rows with their multiplicity.
SELECT *, count(*)::BIGINT AS count FROM caregiver_events GROUP BY ALL
