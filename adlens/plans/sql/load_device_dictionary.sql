SELECT f[1] AS value, arg_max(f[2], line_no) AS code
FROM (SELECT line_no, string_split(regexp_replace(line, '(##)+$', ''), '##') AS f FROM device_dictionary
      WHERE regexp_replace(line, '(##)+$', '') <> '')
WHERE len(f) >= 2 GROUP BY 1
