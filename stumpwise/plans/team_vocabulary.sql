-- Per encoded column and value: frequency among shortlisted rows and index by falling frequency, then text.
WITH teams AS (SELECT trim(team_name) AS team FROM team_ranking WHERE team_ranking BETWEEN 1 AND 8),
rows AS (SELECT DISTINCT * FROM match_results
         WHERE winner IS NOT NULL AND winner NOT IN ('Match abandoned', 'No result')
           AND (team_1 IN (SELECT team FROM teams) OR team_2 IN (SELECT team FROM teams))),
vals AS (SELECT 'team_1' AS column_name, team_1 AS value FROM rows
         UNION ALL SELECT 'team_2', team_2 FROM rows
         UNION ALL SELECT 'winner', winner FROM rows)
SELECT column_name, value, count(*) AS frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::DOUBLE AS idx
FROM vals GROUP BY column_name, value
