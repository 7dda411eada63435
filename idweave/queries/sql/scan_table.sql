-- The stored crosswalk as current table.
SELECT * FROM identity_crosswalk
