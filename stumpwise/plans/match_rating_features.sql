-- Won matches with both sides' latest ranking row published before the match day (midnight UTC).
WITH m AS (
  SELECT DISTINCT match_ref, trim(team_1) AS team_1, trim(team_2) AS team_2, trim(winner) AS winner,
         CASE WHEN regexp_full_match(trim(match_date), '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
              THEN try_strptime(trim(match_date), '%d %b %Y')::DATE END AS match_date
  FROM (SELECT DISTINCT * FROM match_results)
), won AS (SELECT * FROM m WHERE match_date IS NOT NULL AND (winner = team_1 OR winner = team_2)),
sides AS (SELECT match_ref, match_date, 1 AS side, team_1 AS team FROM won
          UNION ALL SELECT match_ref, match_date, 2, team_2 FROM won),
held AS (
  SELECT s.match_ref, s.side, r.position, r.rating
  FROM sides s JOIN ranking_history r ON trim(r.team_name) = s.team AND r.published_at::TIMESTAMP < s.match_date::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY s.match_ref, s.side
                             ORDER BY r.published_at DESC, r.position, r.rating DESC) = 1
)
SELECT won.match_ref, won.match_date, won.team_1, won.team_2, a.position AS position_1, a.rating AS rating_1,
       b.position AS position_2, b.rating AS rating_2, won.winner = won.team_1 AS team_1_won
FROM won LEFT JOIN held a ON a.match_ref = won.match_ref AND a.side = 1
         LEFT JOIN held b ON b.match_ref = won.match_ref AND b.side = 2
