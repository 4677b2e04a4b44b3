-- Training or test side per shortlisted match: md5 bucket of '42:' || match_ref below 0.2 is test.
WITH teams AS (SELECT trim(team_name) AS team FROM team_ranking WHERE team_ranking BETWEEN 1 AND 8),
rows AS (SELECT DISTINCT * FROM match_results
         WHERE winner IS NOT NULL AND winner NOT IN ('Match abandoned', 'No result')
           AND (team_1 IN (SELECT team FROM teams) OR team_2 IN (SELECT team FROM teams)))
SELECT match_ref,
       CASE WHEN (('0x' || substr(md5('42:' || match_ref), 1, 8))::BIGINT % 10000) / 10000.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM rows
