"""Complete batch jobs over the stored tables, each a function of (spark, data_dir)."""
