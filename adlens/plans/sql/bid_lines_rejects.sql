SELECT line, CAST(len(string_split(line, ',')) AS BIGINT) AS fields FROM bid_lines WHERE len(string_split(line, ',')) < 85
