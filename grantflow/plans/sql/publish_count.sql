-- Messages per producer day and first source_type header, with distinct values.
WITH m AS (
  SELECT CAST("timestamp" AS DATE) AS day,
         decode(list_filter(headers, lambda h: h.key = 'source_type')[1].value) AS source_type, value
  FROM grant_messages
)
SELECT day, source_type, count(*) AS n_messages, count(DISTINCT value) AS n_distinct_values FROM m GROUP BY 1, 2
