SELECT log_day, CAST(count(*) AS BIGINT) AS events,
  CAST(count_if(provincename = '未知国家') AS BIGINT) AS place_misses,
  CAST(count_if(lat IS NULL) AS BIGINT) AS coord_misses,
  count_if(provincename = '未知国家') / count(*) AS place_miss_rate
FROM enriched GROUP BY log_day
