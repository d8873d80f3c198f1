-- The entries with fewer than four fields.
SELECT file_name, entry[1:50] AS preview
FROM cleaned_entries
WHERE len(string_split(entry, ' | ')) < 4
