"""Jobs: operators bound to a folder of tables, each taking (spark, base_dir)."""
