"""Sources and sinks: archive fetch and extraction, CSV parsing, catalog tables."""
