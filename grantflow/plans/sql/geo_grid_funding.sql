-- Funding on a half-degree grid of known commune coordinates.
SELECT floor(longitude_commune_etablissement / 0.5) * 0.5 AS cell_lon,
       floor(latitude_commune_etablissement / 0.5) * 0.5 AS cell_lat,
       count(*) AS n_rows, count(DISTINCT trim(code_insee_etablissement)) AS n_communes,
       CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE) AS total_autorise
FROM grant_rows
WHERE longitude_commune_etablissement IS NOT NULL AND NOT isnan(longitude_commune_etablissement)
  AND latitude_commune_etablissement IS NOT NULL AND NOT isnan(latitude_commune_etablissement)
GROUP BY 1, 2
