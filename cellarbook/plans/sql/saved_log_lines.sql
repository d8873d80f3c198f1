-- The merged log as read back from text files.
SELECT line FROM merged_log
