-- Rows breaking format rules, with the rule names in alphabetical order.
WITH d AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(date_de_depot_dun_dossier_complet), '^\d{4}-\d{2}-\d{2}(T.*)?$')
           THEN CAST(try_strptime(substr(trim(date_de_depot_dun_dossier_complet), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(date_de_depot_dun_dossier_complet), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_de_depot_dun_dossier_complet), '%d/%m/%Y') AS DATE) END AS filed,
    CASE WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{4}-\d{2}-\d{2}(T.*)?$')
           THEN CAST(try_strptime(substr(trim(date_de_decision_initiale_pm), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_de_decision_initiale_pm), '%d/%m/%Y') AS DATE) END AS decided,
    CASE WHEN regexp_matches(trim(date_de_notification), '^\d{4}-\d{2}-\d{2}(T.*)?$')
           THEN CAST(try_strptime(substr(trim(date_de_notification), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(date_de_notification), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_de_notification), '%d/%m/%Y') AS DATE) END AS notified
  FROM grant_rows
), r AS (
  SELECT uuid, list_filter([
    CASE WHEN isnan(montants_autorises_subventions) OR isnan(montants_autorises_ar) OR isnan(total_autorise)
           OR isnan(total_autorise_avant_indus) OR isnan(total_contractualise) OR isnan(total_contractualise_avant_indus)
           OR isnan(total_indus) THEN 'amount_nan' END,
    CASE WHEN montants_autorises_subventions < 0 OR montants_autorises_ar < 0 OR total_autorise < 0
           OR total_autorise_avant_indus < 0 OR total_contractualise < 0 OR total_contractualise_avant_indus < 0
           OR total_indus < 0 THEN 'amount_negative' END,
    CASE WHEN (date_de_depot_dun_dossier_complet IS NOT NULL AND filed IS NULL)
           OR (date_de_decision_initiale_pm IS NOT NULL AND decided IS NULL)
           OR (date_de_notification IS NOT NULL AND notified IS NULL) THEN 'date_unreadable' END,
    CASE WHEN decided < filed THEN 'decision_before_filing' END,
    CASE WHEN code_departement IS NOT NULL
          AND NOT regexp_full_match(code_departement, '0[1-9]|1[0-9]|2[1-9]|[3-8][0-9]|9[0-5]|2A|2B|97[1-6]') THEN 'department_format' END,
    CASE WHEN siren IS NOT NULL AND NOT regexp_full_match(siren, '[0-9]{9}') THEN 'siren_format' END,
    CASE WHEN regexp_full_match(siret, '[0-9]{14}') AND regexp_full_match(siren, '[0-9]{9}') AND NOT starts_with(siret, siren)
         THEN 'siren_mismatch' END,
    CASE WHEN siret IS NOT NULL AND NOT regexp_full_match(siret, '[0-9]{14}') THEN 'siret_format' END,
    CASE WHEN NOT isnan(total_autorise) AND NOT isnan(montants_autorises_subventions) AND NOT isnan(montants_autorises_ar)
          AND abs(total_autorise - (montants_autorises_subventions + montants_autorises_ar)) > 0.01 THEN 'total_mismatch' END
  ], lambda x: x IS NOT NULL) AS failures
  FROM d
)
SELECT uuid, failures, CAST(len(failures) AS INTEGER) AS n_failures FROM r WHERE len(failures) > 0
