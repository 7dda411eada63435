-- Link rows without EDIPI whose flag is Y or unknown.
SELECT * FROM person_site_links WHERE EDIPI IS NULL AND (POWFlag = 'Y' OR POWFlag IS NULL)
