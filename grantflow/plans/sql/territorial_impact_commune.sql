-- Per commune: label, region, rows, firms, amount, amount per firm, mean position and rank in region.
WITH r AS (SELECT *, trim(code_insee_etablissement) AS c FROM grant_rows WHERE code_insee_etablissement IS NOT NULL),
lab AS (
  SELECT c, libelle_commune_etablissement AS label,
         row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, libelle_commune_etablissement) AS rn
  FROM r WHERE libelle_commune_etablissement IS NOT NULL GROUP BY c, libelle_commune_etablissement
), reg AS (
  SELECT c, code_region, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, code_region) AS rn
  FROM r WHERE code_region IS NOT NULL GROUP BY c, code_region
), agg AS (
  SELECT c, count(*) AS n_rows, count(DISTINCT siren) AS n_firms,
         CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE) AS total_autorise,
         avg(CASE WHEN NOT isnan(longitude_commune_etablissement) AND NOT isnan(latitude_commune_etablissement)
                   AND latitude_commune_etablissement IS NOT NULL THEN longitude_commune_etablissement END) AS mean_longitude,
         avg(CASE WHEN NOT isnan(longitude_commune_etablissement) AND NOT isnan(latitude_commune_etablissement)
                   AND longitude_commune_etablissement IS NOT NULL THEN latitude_commune_etablissement END) AS mean_latitude
  FROM r GROUP BY c
), j AS (
  SELECT a.c AS code_insee_etablissement, l.label, g.code_region, a.n_rows, a.n_firms, a.total_autorise,
         CASE WHEN a.n_firms <> 0 THEN a.total_autorise / a.n_firms END AS amount_per_firm, a.mean_longitude, a.mean_latitude
  FROM agg a LEFT JOIN lab l ON l.c = a.c AND l.rn = 1 LEFT JOIN reg g ON g.c = a.c AND g.rn = 1
)
SELECT *, CAST(rank() OVER (PARTITION BY code_region ORDER BY total_autorise DESC NULLS LAST) AS INTEGER) AS rank_in_region FROM j
