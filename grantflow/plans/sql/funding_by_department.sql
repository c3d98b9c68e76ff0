-- Funding per department with region subtotals and a grand total; codes trimmed, one digit padded.
WITH r AS (
  SELECT *, CASE WHEN regexp_matches(trim(code_departement), '^[0-9]$') THEN '0' || trim(code_departement)
                 ELSE trim(code_departement) END AS dep
  FROM grant_rows
), lab AS (
  SELECT code_region, dep, libelle_departement,
         row_number() OVER (PARTITION BY code_region, dep ORDER BY count(*) DESC, libelle_departement) AS rn
  FROM r WHERE libelle_departement IS NOT NULL GROUP BY code_region, dep, libelle_departement
), agg AS (
  SELECT CASE GROUPING(code_region, dep) WHEN 0 THEN 'department' WHEN 1 THEN 'region' ELSE 'total' END AS level,
         code_region, dep AS code_departement, GROUPING(code_region, dep) AS g,
         count(*) AS n_rows, count(DISTINCT trim(code_projet)) AS n_projects,
         CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE) AS total_autorise
  FROM r GROUP BY ROLLUP (code_region, dep)
)
SELECT a.level, a.code_region, a.code_departement, CASE WHEN a.g = 0 THEN l.libelle_departement END AS libelle_departement,
       a.n_rows, a.n_projects, a.total_autorise
FROM agg a LEFT JOIN lab l ON a.g = 0 AND l.rn = 1 AND a.code_region IS NOT DISTINCT FROM l.code_region
                          AND a.code_departement IS NOT DISTINCT FROM l.dep
