-- Ranked teams with rating, decided matches played and won (distinct rows, trimmed names).
WITH d AS (SELECT DISTINCT * FROM match_results),
kept AS (SELECT trim(team_1) AS t1, trim(team_2) AS t2, trim(winner) AS w FROM d
         WHERE trim(winner) IS NOT NULL AND trim(winner) NOT IN ('Match abandoned', 'No result')),
sides AS (SELECT t1 AS team, w FROM kept UNION ALL SELECT t2, w FROM kept WHERE t2 <> t1),
per_team AS (SELECT team, count(*) AS played, count(*) FILTER (WHERE w = team) AS won
             FROM sides GROUP BY team)
SELECT r.team_ranking, trim(r.team_name) AS team_name, r.rating,
       coalesce(p.played, 0) AS played, coalesce(p.won, 0) AS won,
       CASE WHEN coalesce(p.played, 0) > 0 THEN p.won / p.played END AS win_share
FROM team_ranking r LEFT JOIN per_team p ON trim(r.team_name) = p.team
