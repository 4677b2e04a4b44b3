-- Mean stored strike rate and innings count per player, season and half (latest delivery per file and match).
WITH latest AS (
  SELECT * FROM batting_innings WHERE strpos(file_name, '_') > 0
  QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1
), cleaned AS (
  SELECT string_split(file_name, '_')[-2] AS player,
         CASE WHEN regexp_full_match(start_date, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
              THEN try_strptime(start_date, '%d %b %Y') END AS day,
         CASE WHEN trim(sr) = '-' THEN 0::DECIMAL(18,6)
              WHEN regexp_full_match(trim(sr), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(sr) AS DECIMAL(18,6)) END AS rate
  FROM latest
)
SELECT player, year(day)::INTEGER AS season, (CASE WHEN month(day) <= 6 THEN 1 ELSE 2 END)::INTEGER AS half,
       count(*) AS innings, sum(rate)::DOUBLE / count(rate) AS mean_strike_rate
FROM cleaned WHERE day IS NOT NULL GROUP BY ALL
