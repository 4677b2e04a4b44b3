-- Career batting figures per player over validated latest innings (runs per dismissal, runs per 100 balls).
WITH typed AS (
WITH latest AS (
  SELECT * FROM batting_innings
  QUALIFY row_number() OVER (PARTITION BY file_name, match_ref ORDER BY loaded_at DESC) = 1
), t AS (
  SELECT *, trim(runs) AS runs_t, trim(mins) AS mins_t, trim(bf) AS bf_t, trim(fours) AS fours_t,
         trim(sixes) AS sixes_t, trim(sr) AS sr_t, trim(pos) AS pos_t, trim(inns) AS inns_t,
         trim(dismissal) AS dis_t, trim(start_date) AS date_t
  FROM latest
), valid AS (
  SELECT * FROM t
  WHERE (regexp_full_match(runs_t, '[0-9]+[*]?') OR runs_t IN ('DNB', 'TDNB'))
    AND (mins_t IS NULL OR regexp_full_match(mins_t, '[0-9]+') OR mins_t = '-')
    AND (regexp_full_match(bf_t, '[0-9]+') OR bf_t = '-')
    AND (regexp_full_match(fours_t, '[0-9]+') OR fours_t = '-')
    AND (regexp_full_match(sixes_t, '[0-9]+') OR sixes_t = '-')
    AND (regexp_full_match(sr_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR sr_t = '-')
    AND (regexp_full_match(pos_t, '[0-9]+') OR pos_t = '-')
    AND (regexp_full_match(inns_t, '[0-9]+') OR inns_t = '-')
    AND regexp_full_match(date_t, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
    AND try_strptime(date_t, '%d %b %Y') IS NOT NULL
)
SELECT file_name, match_ref,
       CASE WHEN strpos(file_name, '_') > 0 THEN string_split(file_name, '_')[-2] END AS player,
       CASE WHEN runs_t IN ('DNB', 'TDNB') THEN runs_t ELSE 'batted' END AS status,
       CASE WHEN runs_t IN ('DNB', 'TDNB') THEN NULL ELSE TRY_CAST(regexp_replace(runs_t, '[*]$', '') AS INTEGER) END AS runs,
       runs_t LIKE '%*' AS not_out,
       TRY_CAST(CASE WHEN mins_t <> '-' THEN mins_t END AS INTEGER) AS mins,
       TRY_CAST(CASE WHEN bf_t <> '-' THEN bf_t END AS INTEGER) AS balls_faced,
       TRY_CAST(CASE WHEN fours_t <> '-' THEN fours_t END AS INTEGER) AS fours,
       TRY_CAST(CASE WHEN sixes_t <> '-' THEN sixes_t END AS INTEGER) AS sixes,
       TRY_CAST(CASE WHEN sr_t <> '-' THEN sr_t END AS DOUBLE) AS strike_rate,
       TRY_CAST(CASE WHEN pos_t <> '-' THEN pos_t END AS INTEGER) AS position,
       CASE WHEN dis_t <> '-' THEN dis_t END AS dismissal,
       TRY_CAST(CASE WHEN inns_t <> '-' THEN inns_t END AS INTEGER) AS innings,
       trim(regexp_replace(opposition, '^v ', '')) AS opposition,
       ground,
       try_strptime(date_t, '%d %b %Y')::DATE AS start_date,
       loaded_at
FROM valid
), batted AS (SELECT * FROM typed WHERE status = 'batted' AND player IS NOT NULL)
SELECT player, count(*) AS innings, count(*) FILTER (WHERE not_out) AS not_outs,
       sum(runs)::BIGINT AS runs, sum(balls_faced)::BIGINT AS balls_faced, max(runs) AS highest,
       CASE WHEN count(*) - count(*) FILTER (WHERE not_out) > 0
            THEN sum(runs)::DOUBLE / (count(*) - count(*) FILTER (WHERE not_out)) END AS average,
       CASE WHEN sum(balls_faced) > 0 THEN (sum(runs) FILTER (WHERE balls_faced IS NOT NULL))::DOUBLE * 100.0 / sum(balls_faced) END AS strike_rate,
       count(*) FILTER (WHERE runs >= 50 AND runs < 100) AS fifties,
       count(*) FILTER (WHERE runs >= 100) AS hundreds,
       count(*) FILTER (WHERE runs = 0 AND NOT not_out) AS ducks
FROM batted GROUP BY player
