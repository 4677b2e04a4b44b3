-- Per match year: delivered lines, lines more than 30 days late, and the largest delay in whole days.
WITH rows AS (
  SELECT CASE WHEN regexp_full_match(start_date, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
              THEN try_strptime(start_date, '%d %b %Y')::DATE END AS day,
         epoch_us(loaded_at) AS loaded_us
  FROM batting_innings
), delays AS (
  SELECT year(day) AS year,
         loaded_us - (day - DATE '1970-01-01')::BIGINT * 86400000000 AS delay
  FROM rows WHERE day IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_rows,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM delays GROUP BY year
