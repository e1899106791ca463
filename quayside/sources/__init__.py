"""Sources and sinks: landed JSON Lines and CSV files, and the writers for results."""
