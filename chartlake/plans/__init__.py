"""Jobs and reports as functions of (spark, data_dir), each with reference SQL for its result."""
