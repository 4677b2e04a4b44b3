-- Per source, innings file and column: delivered cells breaking the column's format, the file's rows, least bad value.
WITH bat AS (
  SELECT file_name, count(*) OVER (PARTITION BY file_name) AS file_rows,
         [struct_pack(c := 'runs', v := runs, ok := coalesce(regexp_full_match(trim(runs), '[0-9]+[*]?') OR trim(runs) IN ('DNB', 'TDNB'), false)),
          struct_pack(c := 'mins', v := mins, ok := trim(mins) IS NULL OR coalesce(regexp_full_match(trim(mins), '[0-9]+') OR trim(mins) = '-', false)),
          struct_pack(c := 'bf', v := bf, ok := coalesce(regexp_full_match(trim(bf), '[0-9]+') OR trim(bf) = '-', false)),
          struct_pack(c := 'fours', v := fours, ok := coalesce(regexp_full_match(trim(fours), '[0-9]+') OR trim(fours) = '-', false)),
          struct_pack(c := 'sixes', v := sixes, ok := coalesce(regexp_full_match(trim(sixes), '[0-9]+') OR trim(sixes) = '-', false)),
          struct_pack(c := 'sr', v := sr, ok := coalesce(regexp_full_match(trim(sr), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR trim(sr) = '-', false)),
          struct_pack(c := 'pos', v := pos, ok := coalesce(regexp_full_match(trim(pos), '[0-9]+') OR trim(pos) = '-', false)),
          struct_pack(c := 'inns', v := inns, ok := coalesce(regexp_full_match(trim(inns), '[0-9]+') OR trim(inns) = '-', false)),
          struct_pack(c := 'start_date', v := start_date, ok := coalesce(regexp_full_match(trim(start_date), '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') AND try_strptime(trim(start_date), '%d %b %Y') IS NOT NULL, false))
         ] AS cells
  FROM batting_innings
), bowl AS (
  SELECT file_name, count(*) OVER (PARTITION BY file_name) AS file_rows,
         [struct_pack(c := 'overs', v := overs, ok := coalesce(regexp_full_match(trim(overs), '[0-9]+([.][0-5])?') OR trim(overs) IN ('DNB', 'TDNB'), false)),
          struct_pack(c := 'mdns', v := mdns, ok := coalesce(regexp_full_match(trim(mdns), '[0-9]+') OR trim(mdns) = '-', false)),
          struct_pack(c := 'runs', v := runs, ok := coalesce(regexp_full_match(trim(runs), '[0-9]+') OR trim(runs) = '-', false)),
          struct_pack(c := 'wkts', v := wkts, ok := coalesce(regexp_full_match(trim(wkts), '[0-9]+') OR trim(wkts) = '-', false)),
          struct_pack(c := 'econ', v := econ, ok := coalesce(regexp_full_match(trim(econ), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR trim(econ) = '-', false)),
          struct_pack(c := 'pos', v := pos, ok := coalesce(regexp_full_match(trim(pos), '[0-9]+') OR trim(pos) = '-', false)),
          struct_pack(c := 'inns', v := inns, ok := coalesce(regexp_full_match(trim(inns), '[0-9]+') OR trim(inns) = '-', false)),
          struct_pack(c := 'start_date', v := start_date, ok := coalesce(regexp_full_match(trim(start_date), '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') AND try_strptime(trim(start_date), '%d %b %Y') IS NOT NULL, false))
         ] AS cells
  FROM bowling_innings
), cells AS (
  SELECT 'batting' AS source, file_name, file_rows, unnest(cells) AS x FROM bat
  UNION ALL SELECT 'bowling', file_name, file_rows, unnest(cells) FROM bowl
)
SELECT source, file_name, x.c AS column_name, count(*) AS bad_cells, any_value(file_rows) AS file_rows,
       min(x.v) AS example
FROM cells WHERE NOT x.ok
GROUP BY source, file_name, x.c
