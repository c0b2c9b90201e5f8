"""Sources and sinks: landed feeds, topic messages, CSV exports and archives."""
