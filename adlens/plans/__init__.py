"""Jobs over a folder of tables, and the daily pipeline."""
