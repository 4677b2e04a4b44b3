-- Per player and season: exact means of the cleaned bowling numbers (whole overs) of the latest deliveries.
WITH latest AS (
  SELECT * FROM bowling_innings
  QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1
), cells AS (
  SELECT CASE WHEN strpos(file_name, '_') > 0 THEN string_split(file_name, '_')[-2] END AS player,
         TRY_CAST(right(start_date, 4) AS INTEGER) AS season,
         trim(overs) AS overs_t, trim(mdns) AS mdns_t, trim(runs) AS runs_t,
         trim(wkts) AS wkts_t, trim(econ) AS econ_t
  FROM latest
), cleaned AS (
  SELECT player, season,
    CASE WHEN overs_t IN ('DNB', 'TDNB', '-') THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(overs_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN trunc(TRY_CAST(overs_t AS DECIMAL(18,6)))::DECIMAL(18,6) END AS overs,
    CASE WHEN mdns_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(mdns_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(mdns_t AS DECIMAL(18,6)) END AS mdns,
    CASE WHEN runs_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(runs_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(runs_t AS DECIMAL(18,6)) END AS runs,
    CASE WHEN wkts_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(wkts_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(wkts_t AS DECIMAL(18,6)) END AS wkts,
    CASE WHEN econ_t = '-' THEN 0::DECIMAL(18,6)
         WHEN regexp_full_match(econ_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(econ_t AS DECIMAL(18,6)) END AS econ
  FROM cells
)
SELECT player, season,
       sum(overs)::DOUBLE / count(overs) AS mean_overs,
       sum(mdns)::DOUBLE / count(mdns) AS mean_maidens,
       sum(runs)::DOUBLE / count(runs) AS mean_runs_conceded,
       sum(wkts)::DOUBLE / count(wkts) AS mean_wickets,
       sum(econ)::DOUBLE / count(econ) AS mean_economy
FROM cleaned WHERE player IS NOT NULL AND season IS NOT NULL
GROUP BY player, season
