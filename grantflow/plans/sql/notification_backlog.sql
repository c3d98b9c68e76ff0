-- Projects with a decision date and no notification date, with days waited at the end of 2026.
WITH d AS (
  SELECT trim(code_projet) AS code_projet, regexp_replace(siret, '\s', '', 'g') AS siret_key,
    CASE WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{4}-\d{2}-\d{2}(T.*)?$')
           THEN CAST(try_strptime(substr(trim(date_de_decision_initiale_pm), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_de_decision_initiale_pm), '%d/%m/%Y') AS DATE) END AS decided,
    CASE WHEN regexp_matches(trim(date_de_notification), '^\d{4}-\d{2}-\d{2}(T.*)?$')
           THEN CAST(try_strptime(substr(trim(date_de_notification), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(date_de_notification), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_de_notification), '%d/%m/%Y') AS DATE) END AS notified
  FROM grant_rows WHERE code_projet IS NOT NULL
), p AS (
  SELECT code_projet, min(decided) AS decision_date, count(notified) AS n_notified, count(DISTINCT siret_key) AS n_partners
  FROM d GROUP BY 1
)
SELECT code_projet, decision_date, CAST(DATE '2026-12-31' - decision_date AS INTEGER) AS days_waiting, n_partners
FROM p WHERE decision_date IS NOT NULL AND n_notified = 0
