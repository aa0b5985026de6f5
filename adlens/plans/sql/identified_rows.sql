SELECT coalesce(sessionid, '') AS sessionid, log_day, coalesce(imei, '') AS imei, coalesce(mac, '') AS mac,
  coalesce(idfa, '') AS idfa, coalesce(openudid, '') AS openudid, coalesce(androidid, '') AS androidid
FROM bid_events
WHERE coalesce(imei, '') <> '' OR coalesce(imeimd5, '') <> '' OR coalesce(imeisha1, '') <> ''
   OR coalesce(mac, '') <> '' OR coalesce(macmd5, '') <> '' OR coalesce(macsha1, '') <> ''
   OR coalesce(idfa, '') <> '' OR coalesce(idfamd5, '') <> '' OR coalesce(idfasha1, '') <> ''
   OR coalesce(openudid, '') <> '' OR coalesce(openudidmd5, '') <> '' OR coalesce(openudidsha1, '') <> ''
   OR coalesce(androidid, '') <> '' OR coalesce(androididmd5, '') <> '' OR coalesce(androididsha1, '') <> ''
