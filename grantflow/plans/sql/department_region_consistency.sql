-- Per department code: rows, regions, main region and rows placed in another region.
WITH r AS (
  SELECT CASE WHEN regexp_matches(trim(code_departement), '^[0-9]$') THEN '0' || trim(code_departement)
              ELSE trim(code_departement) END AS code_departement, code_region
  FROM grant_rows WHERE code_departement IS NOT NULL
), c AS (SELECT code_departement, code_region, count(*) AS n FROM r GROUP BY 1, 2),
m AS (
  SELECT code_departement, code_region AS main_region, n AS main_n,
         row_number() OVER (PARTITION BY code_departement ORDER BY n DESC, code_region) AS rn
  FROM c WHERE code_region IS NOT NULL
)
SELECT c.code_departement, sum(c.n) AS n_rows, count(c.code_region) AS n_regions, any_value(m.main_region) AS main_region,
       coalesce(sum(CASE WHEN c.code_region IS NOT NULL THEN c.n END) - any_value(m.main_n), 0) AS n_off_main
FROM c LEFT JOIN m ON m.code_departement = c.code_departement AND m.rn = 1
GROUP BY c.code_departement
