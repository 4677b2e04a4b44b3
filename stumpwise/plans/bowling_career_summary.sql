-- Career bowling figures per player over validated latest innings, with best figures (most wickets, then fewest runs).
WITH typed AS (
WITH latest AS (
  SELECT * FROM bowling_innings
  QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1
), t AS (
  SELECT *, trim(overs) AS overs_t, trim(mdns) AS mdns_t, trim(runs) AS runs_t, trim(wkts) AS wkts_t,
         trim(econ) AS econ_t, trim(pos) AS pos_t, trim(inns) AS inns_t, trim(start_date) AS date_t
  FROM latest
), valid AS (
  SELECT * FROM t
  WHERE (regexp_full_match(overs_t, '[0-9]+([.][0-5])?') OR overs_t IN ('DNB', 'TDNB'))
    AND (regexp_full_match(mdns_t, '[0-9]+') OR mdns_t = '-')
    AND (regexp_full_match(runs_t, '[0-9]+') OR runs_t = '-')
    AND (regexp_full_match(wkts_t, '[0-9]+') OR wkts_t = '-')
    AND (regexp_full_match(econ_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR econ_t = '-')
    AND (regexp_full_match(pos_t, '[0-9]+') OR pos_t = '-')
    AND (regexp_full_match(inns_t, '[0-9]+') OR inns_t = '-')
    AND regexp_full_match(date_t, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
    AND try_strptime(date_t, '%d %b %Y') IS NOT NULL
)
SELECT file_name, match_ref,
       CASE WHEN strpos(file_name, '_') > 0 THEN string_split(file_name, '_')[-2] END AS player,
       CASE WHEN overs_t IN ('DNB', 'TDNB') THEN overs_t ELSE 'bowled' END AS status,
       CASE WHEN overs_t IN ('DNB', 'TDNB') THEN NULL
            ELSE (TRY_CAST(split_part(overs_t, '.', 1) AS INTEGER) * 6
                  + coalesce(TRY_CAST(nullif(split_part(overs_t, '.', 2), '') AS INTEGER), 0))::INTEGER END AS balls,
       TRY_CAST(CASE WHEN mdns_t <> '-' THEN mdns_t END AS INTEGER) AS maidens,
       TRY_CAST(CASE WHEN runs_t <> '-' THEN runs_t END AS INTEGER) AS runs_conceded,
       TRY_CAST(CASE WHEN wkts_t <> '-' THEN wkts_t END AS INTEGER) AS wickets,
       TRY_CAST(CASE WHEN econ_t <> '-' THEN econ_t END AS DOUBLE) AS economy,
       TRY_CAST(CASE WHEN pos_t <> '-' THEN pos_t END AS INTEGER) AS position,
       TRY_CAST(CASE WHEN inns_t <> '-' THEN inns_t END AS INTEGER) AS innings,
       trim(regexp_replace(opposition, '^v ', '')) AS opposition,
       ground,
       try_strptime(date_t, '%d %b %Y')::DATE AS start_date,
       loaded_at
FROM valid
), bowled AS (SELECT * FROM typed WHERE status = 'bowled' AND player IS NOT NULL),
best AS (SELECT player, wickets AS best_wickets, runs_conceded AS best_runs FROM bowled
         QUALIFY row_number() OVER (PARTITION BY player ORDER BY coalesce(wickets, -1) DESC,
                                    coalesce(runs_conceded, 0) ASC) = 1)
SELECT b.player, count(*) AS innings, sum(balls)::BIGINT AS balls, sum(maidens)::BIGINT AS maidens,
       sum(runs_conceded)::BIGINT AS runs_conceded, sum(wickets)::BIGINT AS wickets,
       any_value(best.best_wickets) AS best_wickets,
       CASE WHEN any_value(best.best_wickets) IS NOT NULL THEN coalesce(any_value(best.best_runs), 0) END AS best_runs,
       CASE WHEN sum(wickets) > 0 THEN sum(runs_conceded)::DOUBLE / sum(wickets) END AS average,
       CASE WHEN sum(balls) FILTER (WHERE runs_conceded IS NOT NULL) > 0
            THEN (sum(runs_conceded) FILTER (WHERE balls IS NOT NULL))::DOUBLE * 6.0
                 / sum(balls) FILTER (WHERE runs_conceded IS NOT NULL) END AS economy,
       CASE WHEN sum(wickets) > 0 THEN sum(balls)::DOUBLE / sum(wickets) END AS strike_rate,
       count(*) FILTER (WHERE wickets >= 5) AS five_wicket_innings
FROM bowled b JOIN best ON b.player = best.player GROUP BY b.player
