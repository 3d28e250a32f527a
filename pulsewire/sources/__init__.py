"""Sources and sinks: stored tables, file-backed topics, log archive and store."""
