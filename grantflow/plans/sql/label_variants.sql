-- Codes written with more than one label (departments, communes, firms); labels in binary order.
WITH t AS (
  SELECT 'department' AS entity, trim(code_departement) AS code, libelle_departement AS label FROM grant_rows
  UNION ALL SELECT 'commune', trim(code_insee_etablissement), libelle_commune_etablissement FROM grant_rows
  UNION ALL SELECT 'firm', trim(siren), acteur FROM grant_rows
), d AS (SELECT DISTINCT entity, code, label FROM t WHERE code IS NOT NULL AND label IS NOT NULL),
n AS (
  SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(
           strip_accents(replace(replace(replace(replace(replace(replace(replace(label, 'Œ', 'OE'), 'œ', 'oe'), 'Æ', 'AE'),
                                 'æ', 'ae'), 'ß', 'ss'), '€', 'EUR'), '°', 'deg')),
           '[^\x00-\x7F]', '', 'g'), '[^A-Za-z0-9_\s]', '', 'g'), '\s+', '_', 'g')) AS normalized
  FROM d
)
SELECT entity, code, count(*) AS n_labels, count(DISTINCT normalized) AS n_normalized, list_sort(list(label)) AS labels
FROM n GROUP BY 1, 2 HAVING count(*) >= 2
