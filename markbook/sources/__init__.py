"""Table readers, declared schemas, JDBC extraction and stored datasets."""
