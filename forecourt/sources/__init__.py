"""Data sources and sinks: table schemas, file directories, the store and exports."""
