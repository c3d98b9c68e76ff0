-- Funding per firm across establishments and projects.
WITH labels AS (
  SELECT trim(siren) AS siren, acteur,
         row_number() OVER (PARTITION BY trim(siren) ORDER BY count(*) DESC, acteur) AS rn
  FROM grant_rows WHERE siren IS NOT NULL AND acteur IS NOT NULL GROUP BY trim(siren), acteur
), agg AS (
  SELECT trim(siren) AS siren, count(DISTINCT regexp_replace(siret, '\s', '', 'g')) AS n_establishments,
         count(DISTINCT trim(code_projet)) AS n_projects, count(*) AS n_rows,
         CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE) AS total_autorise,
         CAST(sum(CASE WHEN isnan(total_indus) THEN NULL ELSE CAST(total_indus AS DECIMAL(18,2)) END) AS DOUBLE) AS total_indus
  FROM grant_rows WHERE siren IS NOT NULL GROUP BY 1
)
SELECT a.siren, l.acteur AS acteur_label, a.n_establishments, a.n_projects, a.n_rows, a.total_autorise, a.total_indus
FROM agg a LEFT JOIN labels l ON a.siren = l.siren AND l.rn = 1
