"""Sinks: text lines, Avro year partitions, JDBC tables and stored tables."""
