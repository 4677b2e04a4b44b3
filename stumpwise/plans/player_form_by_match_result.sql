-- Mean strike rate and economy per player in won matches, split by whether the player's team won.
WITH single AS (
  SELECT DISTINCT * FROM match_results
), won AS (
  SELECT match_ref, trim(team_1) AS team_1, trim(team_2) AS team_2, lower(trim(winner)) AS winner FROM single
  QUALIFY count(*) OVER (PARTITION BY match_ref) = 1
), lines AS (
  SELECT * FROM (SELECT 'batting' AS kind, file_name, match_ref, loaded_at, opposition, trim(sr) AS rate FROM batting_innings
                 UNION ALL
                 SELECT 'bowling', file_name, match_ref, loaded_at, opposition, trim(econ) FROM bowling_innings)
  WHERE strpos(file_name, '_') > 0
  QUALIFY row_number() OVER (PARTITION BY kind, file_name, match_ref ORDER BY loaded_at DESC) = 1
), placed AS (
  SELECT kind, string_split(file_name, '_')[-2] AS player, team_1, team_2, winner,
         trim(regexp_replace(opposition, '^v ', '')) AS against,
         CASE WHEN rate = '-' THEN 0::DECIMAL(18,6)
              WHEN regexp_full_match(rate, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(rate AS DECIMAL(18,6)) END AS rate
  FROM lines JOIN won USING (match_ref) WHERE winner IN (lower(team_1), lower(team_2))
)
SELECT player, winner = lower(CASE WHEN against = team_1 THEN team_2 ELSE team_1 END) AS team_won,
       count(*) FILTER (kind = 'batting') AS innings_batting,
       (sum(rate) FILTER (kind = 'batting'))::DOUBLE / nullif(count(rate) FILTER (kind = 'batting'), 0) AS mean_strike_rate,
       count(*) FILTER (kind = 'bowling') AS innings_bowling,
       (sum(rate) FILTER (kind = 'bowling'))::DOUBLE / nullif(count(rate) FILTER (kind = 'bowling'), 0) AS mean_economy
FROM placed WHERE (against = team_1) <> (against = team_2)
GROUP BY ALL
