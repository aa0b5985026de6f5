SELECT DISTINCT long, lat FROM enriched
WHERE regexp_full_match(long, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND regexp_full_match(lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND CAST(lat AS DOUBLE) > 3 AND CAST(lat AS DOUBLE) < 54 AND CAST(long AS DOUBLE) > 63 AND CAST(long AS DOUBLE) < 136
