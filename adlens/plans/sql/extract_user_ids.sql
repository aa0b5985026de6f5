SELECT sessionid, log_day, ids, ids[1] AS primary_id
FROM (SELECT coalesce(sessionid, '') AS sessionid, log_day, list_filter([
    CASE WHEN coalesce(imei, '') <> '' THEN 'IMEI:' || upper(imei) END,
    CASE WHEN coalesce(imeimd5, '') <> '' THEN 'IMEIMD5:' || upper(imeimd5) END,
    CASE WHEN coalesce(imeisha1, '') <> '' THEN 'IMEISHA1:' || upper(imeisha1) END,
    CASE WHEN coalesce(mac, '') <> '' THEN 'MAC:' || upper(mac) END,
    CASE WHEN coalesce(macmd5, '') <> '' THEN 'MACMD5:' || upper(macmd5) END,
    CASE WHEN coalesce(macsha1, '') <> '' THEN 'MACSHA1:' || upper(macsha1) END,
    CASE WHEN coalesce(idfa, '') <> '' THEN 'IDFA:' || upper(idfa) END,
    CASE WHEN coalesce(idfamd5, '') <> '' THEN 'IDFAMD5:' || upper(idfamd5) END,
    CASE WHEN coalesce(idfasha1, '') <> '' THEN 'IDFASHA1:' || upper(idfasha1) END,
    CASE WHEN coalesce(openudid, '') <> '' THEN 'OPENUDID:' || upper(openudid) END,
    CASE WHEN coalesce(openudidmd5, '') <> '' THEN 'OPENUDIDMD5:' || upper(openudidmd5) END,
    CASE WHEN coalesce(openudidsha1, '') <> '' THEN 'OPENUDIDSHA1:' || upper(openudidsha1) END,
    CASE WHEN coalesce(androidid, '') <> '' THEN 'ANDROIDID:' || upper(androidid) END,
    CASE WHEN coalesce(androididmd5, '') <> '' THEN 'ANDROIDIDMD5:' || upper(androididmd5) END,
    CASE WHEN coalesce(androididsha1, '') <> '' THEN 'ANDROIDIDSHA1:' || upper(androididsha1) END], lambda x: x IS NOT NULL) AS ids
  FROM bid_events)
