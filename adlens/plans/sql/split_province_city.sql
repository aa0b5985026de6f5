SELECT place,
  CASE WHEN len(string_split(rtrim(place, '省'), '省')) >= 2 AND rtrim(place, '省') <> ''
       THEN string_split(rtrim(place, '省'), '省')[1] || '省' ELSE place END AS provincename,
  CASE WHEN len(string_split(rtrim(place, '省'), '省')) >= 2 AND rtrim(place, '省') <> ''
       THEN string_split(rtrim(place, '省'), '省')[2] ELSE place END AS cityname
FROM (SELECT DISTINCT place FROM ip_ranges)
