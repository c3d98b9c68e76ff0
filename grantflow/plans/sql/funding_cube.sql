-- Funding over region, normalised project type and filing year with every subtotal.
WITH d AS (
  SELECT code_region, lower(trim(regexp_replace(nfc_normalize(type_de_projet), '\s+', ' ', 'g'))) AS type_key,
         CAST(year(CASE
           WHEN regexp_matches(trim(date_de_depot_dun_dossier_complet), '^\d{4}-\d{2}-\d{2}(T.*)?$')
             THEN CAST(try_strptime(substr(trim(date_de_depot_dun_dossier_complet), 1, 10), '%Y-%m-%d') AS DATE)
           WHEN regexp_matches(trim(date_de_depot_dun_dossier_complet), '^\d{2}/\d{2}/\d{4}$')
             THEN CAST(try_strptime(trim(date_de_depot_dun_dossier_complet), '%d/%m/%Y') AS DATE) END) AS INTEGER) AS filing_year,
         total_autorise
  FROM grant_rows
)
SELECT code_region, type_key, filing_year, CAST(GROUPING(code_region, type_key, filing_year) AS INTEGER) AS grouping,
       count(*) AS n_rows,
       CAST(sum(CASE WHEN isnan(total_autorise) THEN NULL ELSE CAST(total_autorise AS DECIMAL(18,2)) END) AS DOUBLE) AS total_autorise
FROM d GROUP BY CUBE (code_region, type_key, filing_year)
