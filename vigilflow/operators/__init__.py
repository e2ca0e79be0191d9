"""Table-level operators: ``DataFrame -> DataFrame`` functions over reports and records."""
