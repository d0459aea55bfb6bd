"""Sources and sinks: the reading topic, tables in a folder, CSV history
exports and database tables."""
