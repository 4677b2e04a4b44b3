-- Mean stored strike rate per player and opposing team over the latest deliveries.
WITH latest AS (
  SELECT * FROM batting_innings
  QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1
), cleaned AS (
  SELECT CASE WHEN strpos(file_name, '_') > 0 THEN string_split(file_name, '_')[-2] END AS player,
         trim(regexp_replace(opposition, '^v ', '')) AS opposition,
         CASE WHEN trim(sr) = '-' THEN 0::DECIMAL(18,6)
              WHEN regexp_full_match(trim(sr), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(sr) AS DECIMAL(18,6)) END AS rate
  FROM latest
)
SELECT player, opposition, count(*) AS innings, sum(rate)::DOUBLE / count(rate) AS mean_strike_rate
FROM cleaned WHERE player IS NOT NULL AND opposition IS NOT NULL
GROUP BY player, opposition
