-- Batting and bowling yearly means side by side per player and season (full outer match).
WITH bl AS (SELECT * FROM batting_innings
            QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1),
bw AS (SELECT * FROM bowling_innings
       QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1),
bat AS (
  SELECT string_split(file_name, '_')[-2] AS player, TRY_CAST(right(start_date, 4) AS INTEGER) AS season,
    CASE WHEN regexp_replace(trim(runs), '[*]$', '') IN ('DNB', 'TDNB', '-') THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(regexp_replace(trim(runs), '[*]$', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(regexp_replace(trim(runs), '[*]$', '') AS DECIMAL(18,6)) END AS runs,
    CASE WHEN trim(mins) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(mins), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(mins) AS DECIMAL(18,6)) END AS mins,
    CASE WHEN trim(bf) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(bf), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(bf) AS DECIMAL(18,6)) END AS bf,
    CASE WHEN trim(fours) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(fours), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(fours) AS DECIMAL(18,6)) END AS fours,
    CASE WHEN trim(sixes) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(sixes), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(sixes) AS DECIMAL(18,6)) END AS sixes,
    CASE WHEN trim(sr) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(sr), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(sr) AS DECIMAL(18,6)) END AS sr
  FROM bl WHERE strpos(file_name, '_') > 0
), bowl AS (
  SELECT string_split(file_name, '_')[-2] AS player, TRY_CAST(right(start_date, 4) AS INTEGER) AS season,
    CASE WHEN trim(overs) IN ('DNB', 'TDNB', '-') THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(trim(overs), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN trunc(TRY_CAST(trim(overs) AS DECIMAL(18,6)))::DECIMAL(18,6) END AS overs,
    CASE WHEN trim(mdns) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(mdns), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(mdns) AS DECIMAL(18,6)) END AS mdns,
    CASE WHEN trim(runs) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(runs), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(runs) AS DECIMAL(18,6)) END AS runs,
    CASE WHEN trim(wkts) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(wkts), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(wkts) AS DECIMAL(18,6)) END AS wkts,
    CASE WHEN trim(econ) = '-' THEN 0::DECIMAL(18,6) WHEN regexp_full_match(trim(econ), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(econ) AS DECIMAL(18,6)) END AS econ
  FROM bw WHERE strpos(file_name, '_') > 0
), pb AS (
  SELECT player, season, sum(runs)::DOUBLE / count(runs) AS mean_runs, sum(mins)::DOUBLE / count(mins) AS mean_mins,
         sum(bf)::DOUBLE / count(bf) AS mean_balls_faced, sum(fours)::DOUBLE / count(fours) AS mean_fours,
         sum(sixes)::DOUBLE / count(sixes) AS mean_sixes, sum(sr)::DOUBLE / count(sr) AS mean_strike_rate
  FROM bat WHERE season IS NOT NULL GROUP BY player, season
), pw AS (
  SELECT player, season, sum(overs)::DOUBLE / count(overs) AS mean_overs, sum(mdns)::DOUBLE / count(mdns) AS mean_maidens,
         sum(runs)::DOUBLE / count(runs) AS mean_runs_conceded, sum(wkts)::DOUBLE / count(wkts) AS mean_wickets,
         sum(econ)::DOUBLE / count(econ) AS mean_economy
  FROM bowl WHERE season IS NOT NULL GROUP BY player, season
)
SELECT coalesce(pb.player, pw.player) AS player, coalesce(pb.season, pw.season) AS season,
       mean_runs, mean_mins, mean_balls_faced, mean_fours, mean_sixes, mean_strike_rate,
       mean_overs, mean_maidens, mean_runs_conceded, mean_wickets, mean_economy
FROM pb FULL OUTER JOIN pw ON pb.player = pw.player AND pb.season = pw.season
