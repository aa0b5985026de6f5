SELECT log_day, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(request_day < log_day) AS BIGINT) AS late,
  CAST(count_if(request_day IS NULL) AS BIGINT) AS undated,
  CAST(coalesce(max(CASE WHEN request_day < log_day THEN log_day - request_day END), 0) AS BIGINT) AS max_days_late,
  CAST(count_if(request_day > log_day) AS BIGINT) AS early
FROM (SELECT log_day,
        CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) END AS request_day
      FROM bid_events)
GROUP BY log_day
