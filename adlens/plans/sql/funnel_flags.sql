SELECT sessionid, log_day,
  CAST(CASE WHEN m = 1 AND n >= 1 THEN 1 ELSE 0 END AS BIGINT) AS raw_requests,
  CAST(CASE WHEN m = 1 AND n >= 2 THEN 1 ELSE 0 END AS BIGINT) AS valid_requests,
  CAST(CASE WHEN m = 1 AND n = 3 THEN 1 ELSE 0 END AS BIGINT) AS ad_requests,
  CAST(CASE WHEN p AND e AND b AND i AND o THEN 1 ELSE 0 END AS BIGINT) AS bids,
  CAST(CASE WHEN p AND e AND b AND w THEN 1 ELSE 0 END AS BIGINT) AS wins,
  CAST(CASE WHEN m = 2 AND e THEN 1 ELSE 0 END AS BIGINT) AS impressions,
  CAST(CASE WHEN m = 3 AND e THEN 1 ELSE 0 END AS BIGINT) AS clicks,
  CAST(CASE WHEN m = 2 AND e AND b THEN 1 ELSE 0 END AS BIGINT) AS media_impressions,
  CAST(CASE WHEN m = 3 AND e AND b THEN 1 ELSE 0 END AS BIGINT) AS media_clicks,
  CASE WHEN p AND e AND b AND w AND h THEN winprice / 1000.0 ELSE 0 END AS win_amount,
  CASE WHEN p AND e AND b AND w AND h THEN adpayment / 1000.0 ELSE 0 END AS payment_amount
FROM (SELECT coalesce(sessionid, '') AS sessionid, log_day, coalesce(requestmode, 0) AS m, coalesce(processnode, 0) AS n,
        coalesce(iseffective, 0) = 1 AS e, coalesce(isbilling, 0) = 1 AS b, coalesce(isbid, 0) = 1 AS i,
        coalesce(iswin, 0) = 1 AS w, coalesce(adorderid, 0) <> 0 AS o, coalesce(adplatformproviderid, 0) >= 100000 AS p,
        coalesce(adorderid, 0) > 200000 AND coalesce(adcreativeid, 0) > 200000 AS h,
        coalesce(winprice, 0) AS winprice, coalesce(adpayment, 0) AS adpayment
      FROM bid_events)
