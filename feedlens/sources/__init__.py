"""Sources and sinks: Parquet tables, landed JSON topics, CSV, JDBC and the
producer message formats."""
