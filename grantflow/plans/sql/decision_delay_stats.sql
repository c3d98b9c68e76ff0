-- Days from complete filing to initial decision per normalised project type.
WITH d AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(type_de_projet), '\s+', ' ', 'g'))) AS type_key,
    CASE WHEN regexp_matches(trim(date_de_depot_dun_dossier_complet), '^\d{4}-\d{2}-\d{2}(T.*)?$')
           THEN CAST(try_strptime(substr(trim(date_de_depot_dun_dossier_complet), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(date_de_depot_dun_dossier_complet), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_de_depot_dun_dossier_complet), '%d/%m/%Y') AS DATE) END AS filed,
    CASE WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{4}-\d{2}-\d{2}(T.*)?$')
           THEN CAST(try_strptime(substr(trim(date_de_decision_initiale_pm), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_de_decision_initiale_pm), '%d/%m/%Y') AS DATE) END AS decided
  FROM grant_rows
), x AS (SELECT type_key, CAST(decided - filed AS INTEGER) AS days FROM d WHERE filed IS NOT NULL AND decided IS NOT NULL)
SELECT type_key, count(*) AS n_rows, min(days) AS min_days, CAST(median(days) AS DOUBLE) AS median_days,
       avg(days) AS mean_days, max(days) AS max_days
FROM x GROUP BY type_key
