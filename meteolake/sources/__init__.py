"""Sources and sinks: the Parquet warehouse, the bronze document store, JDBC and HTTP."""
