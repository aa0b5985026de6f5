SELECT sessionid, log_day, requestdate, request_day, strftime(request_day, '%Y%m%d') AS day_label
FROM (SELECT coalesce(sessionid, '') AS sessionid, log_day, requestdate,
        CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) END AS request_day
      FROM bid_events)
