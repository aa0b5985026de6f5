SELECT coalesce(sessionid, '') AS sessionid, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT t) = 1 AS identical
FROM bid_events t GROUP BY 1 HAVING count(*) >= 2
