-- Decided matches played and won by the 3rd-ranked team.
WITH focus AS (SELECT trim(team_name) AS team FROM team_ranking WHERE team_ranking = 3)
SELECT focus.team AS team,
       count(*) FILTER (WHERE team_1 = focus.team OR team_2 = focus.team) AS played,
       count(*) FILTER (WHERE (team_1 = focus.team OR team_2 = focus.team) AND winner = focus.team) AS won
FROM match_results, focus
WHERE winner IS NOT NULL AND winner NOT IN ('Match abandoned', 'No result')
GROUP BY focus.team
