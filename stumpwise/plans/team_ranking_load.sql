-- Team ranking with surrounding white space removed from team names.
SELECT team_ranking, trim(team_name) AS team_name, rating FROM team_ranking
