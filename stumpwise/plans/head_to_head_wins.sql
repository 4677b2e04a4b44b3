-- Meetings and wins per ordered pair of different teams in decided matches.
WITH d AS (SELECT * FROM match_results
           WHERE winner IS NOT NULL AND winner NOT IN ('Match abandoned', 'No result')),
sides AS (SELECT team_1 AS team, team_2 AS opponent, winner FROM d
          UNION ALL SELECT team_2, team_1, winner FROM d)
SELECT team, opponent, count(*) AS played, count(*) FILTER (WHERE winner = team) AS wins
FROM sides WHERE team <> opponent GROUP BY team, opponent
