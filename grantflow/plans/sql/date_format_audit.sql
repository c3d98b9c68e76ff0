-- How the three date columns are written.
WITH v AS (
  SELECT 'date_de_depot_dun_dossier_complet' AS "column", date_de_depot_dun_dossier_complet AS d FROM grant_rows
  UNION ALL SELECT 'date_de_decision_initiale_pm', date_de_decision_initiale_pm FROM grant_rows
  UNION ALL SELECT 'date_de_notification', date_de_notification FROM grant_rows
), k AS (
  SELECT "column", CASE
    WHEN d IS NULL THEN 'null'
    WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN CASE WHEN try_strptime(d, '%Y-%m-%d') IS NOT NULL THEN 'iso' ELSE 'impossible' END
    WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T(.|\n)*') THEN CASE WHEN try_strptime(substr(d, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso_time' ELSE 'impossible' END
    WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN CASE WHEN try_strptime(d, '%d/%m/%Y') IS NOT NULL THEN 'dmy' ELSE 'impossible' END
    ELSE 'other' END AS format
  FROM v
)
SELECT "column", format, count(*) AS n_rows FROM k GROUP BY 1, 2
