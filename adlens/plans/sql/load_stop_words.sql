SELECT DISTINCT word FROM stop_words
