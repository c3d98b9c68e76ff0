-- Per establishment number (spaces removed): rows, Luhn validity of siret and of its first nine characters, sirens.
WITH k AS (
  SELECT regexp_replace(siret, '\s', '', 'g') AS siret_key, siren FROM grant_rows WHERE siret IS NOT NULL
), g AS (
  SELECT siret_key, count(*) AS n_rows, count(DISTINCT siren) AS n_sirens FROM k WHERE siret_key <> '' GROUP BY 1
)
SELECT siret_key, n_rows,
  CASE WHEN regexp_full_match(siret_key, '[0-9]{14}') THEN list_sum([
      CASE WHEN i % 2 = 1 THEN (CASE WHEN 2 * CAST(substr(siret_key, 14 - i, 1) AS INTEGER) > 9
                                     THEN 2 * CAST(substr(siret_key, 14 - i, 1) AS INTEGER) - 9
                                     ELSE 2 * CAST(substr(siret_key, 14 - i, 1) AS INTEGER) END)
           ELSE CAST(substr(siret_key, 14 - i, 1) AS INTEGER) END
      FOR i IN range(14)]) % 10 = 0 ELSE false END AS siret_check_ok,
  CASE WHEN regexp_full_match(substr(siret_key, 1, 9), '[0-9]{9}') THEN list_sum([
      CASE WHEN i % 2 = 1 THEN (CASE WHEN 2 * CAST(substr(siret_key, 9 - i, 1) AS INTEGER) > 9
                                     THEN 2 * CAST(substr(siret_key, 9 - i, 1) AS INTEGER) - 9
                                     ELSE 2 * CAST(substr(siret_key, 9 - i, 1) AS INTEGER) END)
           ELSE CAST(substr(siret_key, 9 - i, 1) AS INTEGER) END
      FOR i IN range(9)]) % 10 = 0 ELSE false END AS siren_check_ok,
  n_sirens
FROM g
