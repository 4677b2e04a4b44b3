-- Distinct decided result rows involving a team ranked 1 to 8, without date, margin and ground.
WITH teams AS (SELECT trim(team_name) AS team FROM team_ranking WHERE team_ranking BETWEEN 1 AND 8)
SELECT match_ref, team_1, team_2, winner FROM (
  SELECT DISTINCT * FROM match_results
  WHERE winner IS NOT NULL AND winner NOT IN ('Match abandoned', 'No result')
    AND (team_1 IN (SELECT team FROM teams) OR team_2 IN (SELECT team FROM teams)))
