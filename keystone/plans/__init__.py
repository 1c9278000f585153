"""End-to-end jobs over the workload's tables, each with a ``(spark, data_dir)`` entry point."""
