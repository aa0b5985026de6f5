SELECT log_day, provincename, cityname, CAST(count(*) AS BIGINT) AS num FROM enriched GROUP BY ALL
