"""Change events from the ticketing vendor, read as a Structured Streaming source."""
