SELECT provincename, cityname,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice ELSE 0 END) / 1000.0 AS win_amount,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment ELSE 0 END) / 1000.0 AS payment_amount
FROM (SELECT f[25] AS provincename, f[26] AS cityname,
    CASE WHEN regexp_full_match(trim(f[9], ' 	
'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[9], ' 	
') AS BIGINT), 0) ELSE 0 END AS requestmode, CASE WHEN regexp_full_match(trim(f[36], ' 	
'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[36], ' 	
') AS BIGINT), 0) ELSE 0 END AS processnode, CASE WHEN regexp_full_match(trim(f[31], ' 	
'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[31], ' 	
') AS BIGINT), 0) ELSE 0 END AS iseffective, CASE WHEN regexp_full_match(trim(f[32], ' 	
'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[32], ' 	
') AS BIGINT), 0) ELSE 0 END AS isbilling,
    CASE WHEN regexp_full_match(trim(f[40], ' 	
'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[40], ' 	
') AS BIGINT), 0) ELSE 0 END AS isbid, CASE WHEN regexp_full_match(trim(f[43], ' 	
'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[43], ' 	
') AS BIGINT), 0) ELSE 0 END AS iswin, CASE WHEN regexp_full_match(trim(f[3], ' 	
'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[3], ' 	
') AS BIGINT), 0) ELSE 0 END AS adorderid,
    CASE WHEN regexp_full_match(trim(f[42], ' 	
'), '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN coalesce(TRY_CAST(trim(f[42], ' 	
') AS DOUBLE), 0) ELSE 0 END AS winprice, CASE WHEN regexp_full_match(trim(f[76], ' 	
'), '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN coalesce(TRY_CAST(trim(f[76], ' 	
') AS DOUBLE), 0) ELSE 0 END AS adpayment
  FROM (SELECT string_split(line, ',') AS f FROM bid_lines) WHERE len(f) >= 85) GROUP BY provincename, cityname
