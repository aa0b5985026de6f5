SELECT a.start_ip AS a_start, a.end_ip AS a_end, b.start_ip AS b_start, b.end_ip AS b_end
FROM (SELECT DISTINCT start_ip, end_ip FROM ip_ranges) a JOIN (SELECT DISTINCT start_ip, end_ip FROM ip_ranges) b
  ON a.start_ip < b.start_ip AND b.start_ip <= a.end_ip
