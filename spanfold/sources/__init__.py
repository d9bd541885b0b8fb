"""Sources: the queued trace records and their OTLP decoding."""
