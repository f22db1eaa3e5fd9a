"""Sources and sinks: raw feeds, landed CSV files, JSON payloads, layered storage and JDBC."""
