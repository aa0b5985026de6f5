SELECT sessionid, ip, requestdate, appname, provincename, cityname, long, lat, winprice, keywords, log_day FROM enriched
