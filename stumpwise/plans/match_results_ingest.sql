-- Typed match results: distinct lines, matches with one version only, outcome classified, margin parsed.
WITH d AS (SELECT DISTINCT * FROM match_results),
single AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY match_ref) = 1),
t AS (SELECT match_ref, trim(team_1) AS t1, trim(team_2) AS t2, trim(winner) AS w, trim(margin) AS m,
             trim(ground) AS g, trim(match_date) AS md FROM single)
SELECT match_ref,
       CASE WHEN regexp_full_match(md, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(md, '%d %b %Y')::DATE END AS match_date,
       t1 AS team_1, t2 AS team_2,
       CASE WHEN lower(w) = lower(t1) OR lower(w) = lower(t2) THEN w END AS winner,
       CASE WHEN lower(w) = lower(t1) OR lower(w) = lower(t2) THEN 'won'
            WHEN lower(w) = 'no result' THEN 'no result'
            WHEN lower(w) IN ('match abandoned', 'abandoned') THEN 'abandoned'
            WHEN lower(w) = 'tied' THEN 'tied'
            ELSE 'unknown' END AS outcome,
       TRY_CAST(nullif(regexp_extract(m, '^([0-9]+) runs', 1), '') AS INTEGER) AS margin_runs,
       TRY_CAST(nullif(regexp_extract(m, '^([0-9]+) wickets', 1), '') AS INTEGER) AS margin_wickets,
       coalesce(contains(m, '(DLS method)'), false) AS dls,
       g AS ground
FROM t
