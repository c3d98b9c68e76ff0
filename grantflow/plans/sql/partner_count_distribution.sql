-- Projects by number of distinct partner establishments.
WITH p AS (
  SELECT trim(code_projet) AS code_projet, CAST(count(DISTINCT regexp_replace(siret, '\s', '', 'g')) AS INTEGER) AS n_partners
  FROM grant_rows WHERE code_projet IS NOT NULL GROUP BY 1
)
SELECT n_partners, count(*) AS n_projects FROM p GROUP BY 1
