-- Exact number of distinct players (second-to-last '_' piece of the file name) with a batting line per year.
SELECT CAST(year(try_strptime(start_date, '%d %b %Y')) AS INTEGER) AS year,
       count(DISTINCT string_split(file_name, '_')[-2]) AS players_approx
FROM batting_innings
WHERE strpos(file_name, '_') > 0
  AND regexp_full_match(start_date, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
  AND try_strptime(start_date, '%d %b %Y') IS NOT NULL
GROUP BY 1
