"""Sources and sinks: table folders, landing files, incremental ingest and status feeds."""
