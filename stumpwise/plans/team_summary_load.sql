-- Team tournament history with surrounding white space removed from team names.
SELECT trim(team_name) AS team_name, team_ranking, titles, win_percentage_odi, wc_matches, wc_match_won,
       win_percent_wc, wc_match_loss, loss_percent_wc, tied, no_result, world_cup_winner, recent_points, rating
FROM team_summary
