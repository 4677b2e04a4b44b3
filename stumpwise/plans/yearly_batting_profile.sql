-- Per player and season: exact means of the cleaned batting numbers of the latest deliveries.
WITH latest AS (
  SELECT * FROM batting_innings
  QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1
), cells AS (
  SELECT CASE WHEN strpos(file_name, '_') > 0 THEN string_split(file_name, '_')[-2] END AS player,
         TRY_CAST(right(start_date, 4) AS INTEGER) AS season,
         regexp_replace(trim(runs), '[*]$', '') AS runs_t,
         trim(mins) AS mins_t, trim(bf) AS bf_t, trim(fours) AS fours_t,
         trim(sixes) AS sixes_t, trim(sr) AS sr_t
  FROM latest
), cleaned AS (
  SELECT player, season,
    CASE WHEN runs_t IN ('DNB', 'TDNB', '-') THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(runs_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(runs_t AS DECIMAL(18,6)) END AS runs,
    CASE WHEN mins_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(mins_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(mins_t AS DECIMAL(18,6)) END AS mins,
    CASE WHEN bf_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(bf_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(bf_t AS DECIMAL(18,6)) END AS bf,
    CASE WHEN fours_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(fours_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(fours_t AS DECIMAL(18,6)) END AS fours,
    CASE WHEN sixes_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(sixes_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(sixes_t AS DECIMAL(18,6)) END AS sixes,
    CASE WHEN sr_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(sr_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(sr_t AS DECIMAL(18,6)) END AS sr
  FROM cells
)
SELECT player, season,
       sum(runs)::DOUBLE / count(runs) AS mean_runs,
       sum(mins)::DOUBLE / count(mins) AS mean_mins,
       sum(bf)::DOUBLE / count(bf) AS mean_balls_faced,
       sum(fours)::DOUBLE / count(fours) AS mean_fours,
       sum(sixes)::DOUBLE / count(sixes) AS mean_sixes,
       sum(sr)::DOUBLE / count(sr) AS mean_strike_rate
FROM cleaned WHERE player IS NOT NULL AND season IS NOT NULL
GROUP BY player, season
