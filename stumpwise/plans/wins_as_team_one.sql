-- Wins of the 3rd-ranked team per opponent in decided matches where it is listed as team_1.
WITH focus AS (SELECT trim(team_name) AS team FROM team_ranking WHERE team_ranking = 3)
SELECT team_2 AS opponent, count(*) AS wins
FROM match_results, focus
WHERE winner IS NOT NULL AND winner NOT IN ('Match abandoned', 'No result')
  AND team_1 = focus.team AND winner = focus.team AND team_2 <> focus.team
GROUP BY team_2
