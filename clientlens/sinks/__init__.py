"""Output sinks: file systems, databases and incrementally merged tables."""
