-- Crosswalk rows whose person is not a rating-table person; NULL persons stay.
SELECT * FROM identity_crosswalk x
WHERE NOT EXISTS (SELECT 1 FROM rating_staging r WHERE r.ICN = x.MVIPersonICN)
