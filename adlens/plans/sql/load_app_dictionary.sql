SELECT f[1] AS appid, arg_max(f[2], line_no) AS name
FROM (SELECT line_no, string_split(regexp_replace(line, '(##)+$', ''), '##') AS f FROM app_dictionary
      WHERE regexp_replace(line, '(##)+$', '') <> '')
WHERE len(f) >= 2 GROUP BY 1
