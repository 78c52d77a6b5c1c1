"""Reading tables and topics, writing sinks, and the versioned lookup store."""
