-- Mean stored strike rate per batting file title and calendar year (latest delivery per file and match).
WITH latest AS (
  SELECT * FROM batting_innings
  QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1
), cleaned AS (
  SELECT regexp_replace(file_name, '[.]csv$', '') AS title,
         CASE WHEN regexp_full_match(start_date, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
              THEN year(try_strptime(start_date, '%d %b %Y')) END AS year,
         CASE WHEN trim(sr) = '-' THEN 0::DECIMAL(18,6)
              WHEN regexp_full_match(trim(sr), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(sr) AS DECIMAL(18,6)) END AS rate
  FROM latest
)
SELECT title, CAST(year AS INTEGER) AS year, sum(rate)::DOUBLE / count(rate) AS mean_strike_rate
FROM cleaned WHERE year IS NOT NULL
GROUP BY title, year
