-- Offset range, count, gaps, null values and time range per topic partition.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS n_messages,
       max("offset") - min("offset") + 1 - count(*) AS n_missing,
       count(CASE WHEN value IS NULL THEN 1 END) AS n_null_values,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM grant_messages GROUP BY 1, 2
