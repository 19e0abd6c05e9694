"""Sources and sinks: raw extracts, managed tables and delimited exports."""
