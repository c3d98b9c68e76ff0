-- Amount per month of the initial decision date, running total and change from the previous month.
WITH d AS (
  SELECT *, CASE
      WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{4}-\d{2}-\d{2}(T.*)?$')
        THEN CAST(try_strptime(substr(trim(date_de_decision_initiale_pm), 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(trim(date_de_decision_initiale_pm), '^\d{2}/\d{2}/\d{4}$')
        THEN CAST(try_strptime(trim(date_de_decision_initiale_pm), '%d/%m/%Y') AS DATE) END AS decided
  FROM grant_rows
), m AS (
  SELECT CAST(date_trunc('month', decided) AS DATE) AS period, count(*) AS n_rows,
         coalesce(CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS total_autorise
  FROM d GROUP BY 1
)
SELECT period, n_rows, total_autorise,
       CASE WHEN period IS NOT NULL THEN sum(total_autorise) OVER (ORDER BY period NULLS LAST ROWS UNBOUNDED PRECEDING) END AS running_total,
       CASE WHEN period IS NOT NULL THEN total_autorise - lag(total_autorise) OVER (ORDER BY period NULLS LAST) END AS change
FROM m
