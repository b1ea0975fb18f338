"""Sources and sinks: declared schemas, readers, staging, checks and writers."""
