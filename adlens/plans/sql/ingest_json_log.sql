SELECT ip, coalesce(sessionid, '') AS sessionid, requestdate, callbackdate, coalesce(appname, '') AS appname,
  coalesce(device, '') AS device, coalesce(client, 0) AS client, coalesce(iswin, 0) AS iswin,
  coalesce(winprice, 0) AS winprice, coalesce(keywords, '') AS keywords, coalesce(sex, '') AS sex, log_day
FROM bid_events
