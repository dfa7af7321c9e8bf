"""Sources and sinks: landing tables, raw payload parsers, staging CSV and JDBC."""
