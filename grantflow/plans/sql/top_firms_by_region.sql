-- The ten firms with the most authorised funding in each region.
WITH f AS (
  SELECT code_region, trim(siren) AS siren,
         coalesce(CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS total_autorise
  FROM grant_rows WHERE siren IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY code_region ORDER BY total_autorise DESC, siren) AS rank FROM f
)
SELECT code_region, CAST(rank AS INTEGER) AS rank, siren, total_autorise FROM r WHERE rank <= 10
