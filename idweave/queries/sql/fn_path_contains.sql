-- Caregiver landing files whose path contains csv.
SELECT path FROM landing_files WHERE folder = 'caregiver' AND contains(path, 'csv')
