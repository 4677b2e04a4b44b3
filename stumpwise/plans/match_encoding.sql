-- Team indices, one-hot features (team_1 then team_2, last index all zeros) and winner label per shortlisted match.
WITH teams AS (SELECT trim(team_name) AS team FROM team_ranking WHERE team_ranking BETWEEN 1 AND 8),
rows AS (SELECT DISTINCT * FROM match_results
         WHERE winner IS NOT NULL AND winner NOT IN ('Match abandoned', 'No result')
           AND (team_1 IN (SELECT team FROM teams) OR team_2 IN (SELECT team FROM teams))),
v1 AS (SELECT team_1 AS value, row_number() OVER (ORDER BY count(*) DESC, team_1) - 1 AS idx FROM rows GROUP BY team_1),
v2 AS (SELECT team_2 AS value, row_number() OVER (ORDER BY count(*) DESC, team_2) - 1 AS idx FROM rows GROUP BY team_2),
vw AS (SELECT winner AS value, row_number() OVER (ORDER BY count(*) DESC, winner) - 1 AS idx FROM rows GROUP BY winner),
k AS (SELECT (SELECT count(*) FROM v1) AS k1, (SELECT count(*) FROM v2) AS k2)
SELECT r.match_ref, v1.idx::DOUBLE AS team_1_index, v2.idx::DOUBLE AS team_2_index, vw.idx::DOUBLE AS label,
       list_transform(range(k.k1 - 1), lambda i: CASE WHEN i = v1.idx THEN 1.0 ELSE 0.0 END::DOUBLE)
       || list_transform(range(k.k2 - 1), lambda i: CASE WHEN i = v2.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS features
FROM rows r JOIN v1 ON r.team_1 = v1.value JOIN v2 ON r.team_2 = v2.value JOIN vw ON r.winner = vw.value, k
