-- Year-over-year change of authorised funding per region, by decision year.
WITH d AS (
  SELECT code_region, total_autorise, year(CASE
      WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{4}-\d{2}-\d{2}(T.*)?$')
        THEN CAST(try_strptime(substr(trim(date_de_decision_initiale_pm), 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{2}/\d{2}/\d{4}$')
        THEN CAST(try_strptime(trim(date_de_decision_initiale_pm), '%d/%m/%Y') AS DATE) END) AS decision_year
  FROM grant_rows
), y AS (
  SELECT code_region, CAST(decision_year AS INTEGER) AS decision_year,
         coalesce(CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS total_autorise
  FROM d WHERE decision_year IS NOT NULL GROUP BY 1, 2
)
SELECT a.code_region, a.decision_year, a.total_autorise, b.total_autorise AS previous_total,
       CASE WHEN b.total_autorise <> 0 THEN (a.total_autorise - b.total_autorise) / b.total_autorise END AS yoy_change
FROM y a LEFT JOIN y b ON a.code_region IS NOT DISTINCT FROM b.code_region AND b.decision_year = a.decision_year - 1
