"""Sinks: declared-column conforming, result tables, shards, JDBC and log lines."""
