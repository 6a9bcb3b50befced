"""Sources and sinks: declared source schemas, table readers and target writers."""
