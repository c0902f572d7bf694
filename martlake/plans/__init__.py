"""Query plans: each public function takes ``(spark, base_dir)`` where
``base_dir`` holds the raw tables, and returns a DataFrame."""
