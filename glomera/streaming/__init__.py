"""Jobs that update stored tables from incremental loads or streams."""
