SELECT n.appid, n.names, d.name AS dict_name
FROM (SELECT appid, list_sort(list(DISTINCT appname)) AS names FROM bid_events
      WHERE coalesce(appid, '') <> '' AND coalesce(appname, '') <> '' GROUP BY appid) n
LEFT JOIN (
  SELECT f[1] AS appid, arg_max(f[2], line_no) AS name
  FROM (SELECT line_no, string_split(regexp_replace(line, '(##)+$', ''), '##') AS f FROM app_dictionary
        WHERE regexp_replace(line, '(##)+$', '') <> '')
  WHERE len(f) >= 2 GROUP BY 1) d ON n.appid = d.appid
WHERE len(n.names) >= 2 OR (d.name IS NOT NULL AND n.names[1] <> d.name)
