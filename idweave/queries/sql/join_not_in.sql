-- Crosswalk rows whose person is NOT IN the rating-table persons.
SELECT * FROM identity_crosswalk WHERE MVIPersonICN NOT IN (SELECT ICN FROM rating_staging)
