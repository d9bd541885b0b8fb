"""Command line: validate specs, backfill a series, or run the continuous rollup.

    python -m spanfold validate --specs specs.parquet
    python -m spanfold backfill --source trace_batches --input /data/trace_batches.parquet \
        --spec spec.json --table service_rate --location /data/service_rate
    python -m spanfold stream --queue /data/queue --spec spec.json --table service_rate \
        --location /data/service_rate --checkpoint /ckpt/service_rate [--latest] [--once]
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _spec(path: str | None):
    from spanfold.spec import parse_spec, shipped_spec

    if not path:
        return shipped_spec()
    with open(path, encoding="utf-8") as f:
        return parse_spec(json.load(f))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spanfold")
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("validate", help="report which stored specs can run")
    v.add_argument("--specs", required=True, help="Parquet table of (spec_id, spec_json)")
    b = sub.add_parser("backfill", help="compute a spec's series in one batch and append it")
    b.add_argument("--source", choices=["trace_batches", "span_messages"], required=True)
    b.add_argument("--input", required=True)
    b.add_argument("--spec")
    b.add_argument("--table", required=True)
    b.add_argument("--location", required=True)
    s = sub.add_parser("stream", help="run the continuous rollup on a queue")
    s.add_argument("--queue", help="folder of queue files")
    s.add_argument("--kafka", help="bootstrap servers; with --topic")
    s.add_argument("--topic", default="otlp_spans")
    s.add_argument("--spec")
    s.add_argument("--table", required=True)
    s.add_argument("--location", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--latest", action="store_true", help="start at the latest offsets")
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--trigger", default="1 minute")
    s.add_argument("--as-of", help="expire rows against this wall-clock time after each batch")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"spanfold-{args.command}").getOrCreate()
    if args.command == "validate":
        from spanfold.plans.specs import validate_specs

        validate_specs(spark.read.parquet(args.specs)).orderBy("spec_id").show(truncate=False)
        return 0
    spec = _spec(args.spec)
    if args.command == "backfill":
        from spanfold.plans.messages import result_columns, span_rollup_backfill
        from spanfold.plans.traces import backfill
        from spanfold.operators.flatten import span_rows
        from spanfold.sinks import tables

        tables.ensure_table(spark, args.table, args.location, result_columns(spec))
        records = spark.read.parquet(args.input)
        if args.source == "span_messages":
            span_rollup_backfill(spark, records, args.table, spec=spec)
        else:
            spans = span_rows(records, ["batch_id", "received_at"])
            tables.append(backfill(spans, spec), args.table, spec.order_by or tables.SHIPPED_ORDER,
                          time_col=spec.db_fields[0].name)
        return 0
    from spanfold.streaming import queue
    from spanfold.streaming.span_rollup import SpanRollupStream, run_until_caught_up

    job = SpanRollupStream(spark=spark, checkpoint=args.checkpoint, table=args.table,
                           table_location=args.location, quarantine_table=f"{args.table}_quarantine",
                           quarantine_location=f"{args.location.rstrip('/')}_quarantine", as_of=args.as_of,
                           spec=spec)
    starting = "latest" if args.latest else "earliest"
    if args.kafka:
        source = queue.kafka_queue(spark, args.kafka, args.topic, starting)
    else:
        source = queue.file_queue(spark, args.queue, checkpoint=args.checkpoint, starting=starting)
    query = job.start(source, available_now=args.once, processing_time=args.trigger)
    if args.once:
        run_until_caught_up(query)
    else:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
