-- Partner rows under contract and contracted over authorised amounts, per trimmed programme.
WITH agg AS (
  SELECT trim(programme) AS programme, count(*) AS n_rows,
         count(CASE WHEN NOT isnan(total_contractualise) AND total_contractualise > 0 THEN 1 END) AS n_contracted,
         CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE) AS authorised,
         CAST(sum(CASE WHEN isnan(total_contractualise) THEN NULL ELSE CAST(total_contractualise AS DECIMAL(18,2)) END) AS DOUBLE) AS contracted
  FROM grant_rows GROUP BY 1
)
SELECT programme, n_rows, n_contracted, authorised, contracted,
       CASE WHEN authorised <> 0 THEN contracted / authorised END AS contracted_ratio
FROM agg
