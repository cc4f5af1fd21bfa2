"""Sources and sinks: table loading, snapshots, spreadsheet files and JSON export."""
