SELECT log_day, 'imei' AS id_type, CAST(count_if(coalesce(imei, '') <> '') AS BIGINT) AS events, count_if(coalesce(imei, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'imeimd5' AS id_type, CAST(count_if(coalesce(imeimd5, '') <> '') AS BIGINT) AS events, count_if(coalesce(imeimd5, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'imeisha1' AS id_type, CAST(count_if(coalesce(imeisha1, '') <> '') AS BIGINT) AS events, count_if(coalesce(imeisha1, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'mac' AS id_type, CAST(count_if(coalesce(mac, '') <> '') AS BIGINT) AS events, count_if(coalesce(mac, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'macmd5' AS id_type, CAST(count_if(coalesce(macmd5, '') <> '') AS BIGINT) AS events, count_if(coalesce(macmd5, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'macsha1' AS id_type, CAST(count_if(coalesce(macsha1, '') <> '') AS BIGINT) AS events, count_if(coalesce(macsha1, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'idfa' AS id_type, CAST(count_if(coalesce(idfa, '') <> '') AS BIGINT) AS events, count_if(coalesce(idfa, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'idfamd5' AS id_type, CAST(count_if(coalesce(idfamd5, '') <> '') AS BIGINT) AS events, count_if(coalesce(idfamd5, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'idfasha1' AS id_type, CAST(count_if(coalesce(idfasha1, '') <> '') AS BIGINT) AS events, count_if(coalesce(idfasha1, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'openudid' AS id_type, CAST(count_if(coalesce(openudid, '') <> '') AS BIGINT) AS events, count_if(coalesce(openudid, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'openudidmd5' AS id_type, CAST(count_if(coalesce(openudidmd5, '') <> '') AS BIGINT) AS events, count_if(coalesce(openudidmd5, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'openudidsha1' AS id_type, CAST(count_if(coalesce(openudidsha1, '') <> '') AS BIGINT) AS events, count_if(coalesce(openudidsha1, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'androidid' AS id_type, CAST(count_if(coalesce(androidid, '') <> '') AS BIGINT) AS events, count_if(coalesce(androidid, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'androididmd5' AS id_type, CAST(count_if(coalesce(androididmd5, '') <> '') AS BIGINT) AS events, count_if(coalesce(androididmd5, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
UNION ALL
SELECT log_day, 'androididsha1' AS id_type, CAST(count_if(coalesce(androididsha1, '') <> '') AS BIGINT) AS events, count_if(coalesce(androididsha1, '') <> '') / count(*) AS share FROM bid_events GROUP BY log_day
