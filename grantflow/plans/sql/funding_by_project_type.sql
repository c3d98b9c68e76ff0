-- Projects, subsidies and repayable advances per project type and theme, labels merged by NFC, case and spacing.
WITH r AS (
  SELECT *, lower(trim(regexp_replace(nfc_normalize(type_de_projet), '\s+', ' ', 'g'))) AS type_key,
            lower(trim(regexp_replace(nfc_normalize(thematique), '\s+', ' ', 'g'))) AS theme_key
  FROM grant_rows
), tl AS (
  SELECT type_key, theme_key, type_de_projet,
         row_number() OVER (PARTITION BY type_key, theme_key ORDER BY count(*) DESC, type_de_projet) AS rn
  FROM r WHERE type_de_projet IS NOT NULL GROUP BY type_key, theme_key, type_de_projet
), hl AS (
  SELECT type_key, theme_key, thematique,
         row_number() OVER (PARTITION BY type_key, theme_key ORDER BY count(*) DESC, thematique) AS rn
  FROM r WHERE thematique IS NOT NULL GROUP BY type_key, theme_key, thematique
), agg AS (
  SELECT type_key, theme_key, count(DISTINCT trim(code_projet)) AS n_projects, count(*) AS n_rows,
         CAST(sum(CASE WHEN isnan(montants_autorises_subventions) THEN NULL ELSE CAST(montants_autorises_subventions AS DECIMAL(18,2)) END) AS DOUBLE) AS subsidies,
         CAST(sum(CASE WHEN isnan(montants_autorises_ar) THEN NULL ELSE CAST(montants_autorises_ar AS DECIMAL(18,2)) END) AS DOUBLE) AS repayable_advances
  FROM r GROUP BY type_key, theme_key
)
SELECT a.type_key, a.theme_key, t.type_de_projet AS type_label, h.thematique AS theme_label,
       a.n_projects, a.n_rows, a.subsidies, a.repayable_advances
FROM agg a
LEFT JOIN tl t ON t.rn = 1 AND a.type_key IS NOT DISTINCT FROM t.type_key AND a.theme_key IS NOT DISTINCT FROM t.theme_key
LEFT JOIN hl h ON h.rn = 1 AND a.type_key IS NOT DISTINCT FROM h.type_key AND a.theme_key IS NOT DISTINCT FROM h.theme_key
