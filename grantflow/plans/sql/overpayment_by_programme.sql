-- Overpaid partner rows and overpayments over the amount before them, per trimmed programme.
WITH agg AS (
  SELECT trim(programme) AS programme, count(*) AS n_rows,
         count(CASE WHEN NOT isnan(total_indus) THEN 1 END) AS n_known,
         count(CASE WHEN NOT isnan(total_indus) AND total_indus > 0 THEN 1 END) AS n_overpaid,
         CAST(sum(CASE WHEN isnan(total_indus) THEN NULL ELSE CAST(total_indus AS DECIMAL(18,2)) END) AS DOUBLE) AS total_indus,
         CAST(sum(CASE WHEN isnan(total_autorise_avant_indus) THEN NULL ELSE CAST(total_autorise_avant_indus AS DECIMAL(18,2)) END) AS DOUBLE) AS before_indus
  FROM grant_rows GROUP BY 1
)
SELECT programme, n_rows, n_known, n_overpaid,
       CASE WHEN n_known <> 0 THEN n_overpaid / n_known END AS overpaid_share,
       total_indus, CASE WHEN before_indus <> 0 THEN total_indus / before_indus END AS indus_ratio
FROM agg
