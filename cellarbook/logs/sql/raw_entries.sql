-- Each entry's lines, with the file that holds its first character.
SELECT file_name, entry FROM numbered_entries
