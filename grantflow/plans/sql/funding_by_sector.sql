-- Amount and share per activity division (first two characters of the trimmed code_naf).
WITH agg AS (
  SELECT CASE WHEN trim(code_naf) <> '' THEN substr(trim(code_naf), 1, 2) END AS naf_division,
         count(*) AS n_rows, count(DISTINCT siren) AS n_firms,
         CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE) AS total_autorise
  FROM grant_rows GROUP BY 1
)
SELECT naf_division, n_rows, n_firms, total_autorise,
       CASE WHEN sum(total_autorise) OVER () <> 0 THEN total_autorise / sum(total_autorise) OVER () END AS share
FROM agg
