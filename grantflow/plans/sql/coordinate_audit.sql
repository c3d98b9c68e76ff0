-- Rows whose coordinates are missing, zero, swapped, or away from the commune's usual position.
WITH r AS (
  SELECT uuid, trim(code_insee_etablissement) AS c, longitude_commune_etablissement AS lon, latitude_commune_etablissement AS lat
  FROM grant_rows
), u AS (
  SELECT c, lon AS ulon, lat AS ulat, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, lon, lat) AS rn
  FROM r WHERE c IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND NOT (lon = 0 AND lat = 0)
  GROUP BY c, lon, lat
), j AS (SELECT r.*, u.ulon, u.ulat FROM r LEFT JOIN u ON u.c = r.c AND u.rn = 1)
SELECT uuid, issue FROM (
  SELECT uuid, CASE
    WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'missing'
    WHEN lon = 0 AND lat = 0 THEN 'zero'
    WHEN ulon IS NOT NULL AND abs(lat - ulon) <= 1e-6 AND abs(lon - ulat) <= 1e-6 THEN 'swapped'
    WHEN ulon IS NOT NULL AND (abs(lon - ulon) > 0.01 OR abs(lat - ulat) > 0.01) THEN 'off_commune' END AS issue
  FROM j) WHERE issue IS NOT NULL
