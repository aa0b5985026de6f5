SELECT log_day, provincename, ispname, events, events / sum(events) OVER (PARTITION BY log_day, provincename) AS share
FROM (SELECT log_day, provincename, ispname, CAST(count(*) AS BIGINT) AS events FROM enriched GROUP BY ALL)
