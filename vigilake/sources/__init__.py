"""Data sources and sinks: the message broker, the lakehouse, serving databases and scratch storage."""
