"""Jobs: ingestion, the wide race_results table and every report built on it."""
