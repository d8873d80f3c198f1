-- The typed records, each with the file in which it starts. A time is real if it prints as it was written.
SELECT * REPLACE (
    CASE WHEN try_cast(timestamp AS TIMESTAMP)::VARCHAR = timestamp
        THEN try_cast(timestamp AS TIMESTAMP) END AS timestamp
)
FROM entry_fields
