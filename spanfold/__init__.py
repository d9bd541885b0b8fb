"""spanfold: turn trace spans, or any table or stream of timestamped events, into time-series metrics.

The package is a set of DataFrame -> DataFrame transforms that work on batch and
streaming input alike:

* ``sources``    read queued OTLP payloads (Kafka or a file queue) and decode them.
* ``operators``  flatten traces into spans, extract dimensions and measures, roll
                 them up over tumbling event-time windows, and apply the lateness rule.
* ``sinks``      conform results to declared columns and store them in
                 day-partitioned, sorted, expiring tables (or JDBC).
* ``plans``      named end-to-end jobs over a folder of Parquet tables.
* ``streaming``  the continuous rollup with durable, exactly-once state.
"""

__version__ = "0.1.0"
