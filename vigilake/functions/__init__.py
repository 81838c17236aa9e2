"""Column expressions for timestamps, JSON payloads and network addresses."""
