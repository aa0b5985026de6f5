SELECT log_day, appid, appname, raw_requests, valid_requests, ad_requests, bids, wins, impressions, clicks, wins / bids AS win_rate, clicks / impressions AS click_rate, win_amount, payment_amount
FROM (SELECT log_day, appid, appname,
  CAST(sum(CASE WHEN requestmode <= 2 AND processnode = 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode >= 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000 THEN winprice ELSE 0 END) / 1000.0 AS win_amount,
  sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000 THEN adpayment ELSE 0 END) / 1000.0 AS payment_amount
  FROM enriched GROUP BY log_day, appid, appname)
WHERE bids <> 0 AND impressions <> 0
