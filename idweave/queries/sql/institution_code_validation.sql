-- Source-dimension rows with a NULL, colliding or untrimmed code.
WITH n AS (
  SELECT *, upper(regexp_replace(InstitutionCode, '^\s+|\s+$', '', 'g')) AS norm FROM institutions
)
SELECT MVIInstitutionSID, InstitutionCode, 'null code' AS problem FROM n WHERE InstitutionCode IS NULL
UNION ALL
SELECT MVIInstitutionSID, InstitutionCode, 'code collision' FROM n a
WHERE norm IS NOT NULL AND (SELECT count(*) FROM n b WHERE b.norm = a.norm) > 1
UNION ALL
SELECT MVIInstitutionSID, InstitutionCode, 'untrimmed code' FROM n
WHERE regexp_matches(InstitutionCode, '^\s|\s$')
