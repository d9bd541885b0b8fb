"""Column functions: event time, windows and wall clock; JSON paths and strict measures."""
