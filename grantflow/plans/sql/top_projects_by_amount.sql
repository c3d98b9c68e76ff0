-- The twenty projects with the largest total authorised amount.
WITH r AS (SELECT *, trim(code_projet) AS p FROM grant_rows WHERE code_projet IS NOT NULL),
lab AS (
  SELECT p, libelle_projet, row_number() OVER (PARTITION BY p ORDER BY count(*) DESC, libelle_projet) AS rn
  FROM r WHERE libelle_projet IS NOT NULL GROUP BY p, libelle_projet
), agg AS (
  SELECT p, count(DISTINCT regexp_replace(siret, '\s', '', 'g')) AS n_partners,
         coalesce(CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS total_autorise
  FROM r GROUP BY p
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_autorise DESC, p) AS rank FROM agg
)
SELECT CAST(k.rank AS INTEGER) AS rank, k.p AS code_projet, l.libelle_projet, k.n_partners, k.total_autorise
FROM ranked k LEFT JOIN lab l ON l.p = k.p AND l.rn = 1 WHERE k.rank <= 20
