"""The first-method specs over trace batches against a plain evaluation in arrival order."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from spanfold.plans import specs
from spanfold.spec import parse_spec

EPOCH = dt.datetime(1970, 1, 1)


def records(path):
    """(arrival, event ms, record) of every span."""
    for b in pq.read_table(path).to_pylist():
        for i, rs in enumerate(b["resource_spans"]):
            named = [a for a in ((rs["resource"] or {}).get("attributes") or []) if a["key"] == "service.name"]
            service = ((named[-1]["value"] or {}).get("string_value") or "") if named else "_unknown"
            for j, ss in enumerate(rs["scope_spans"] or []):
                for k, s in enumerate(ss["spans"] or []):
                    start = s["start_time_unix_nano"] or 0
                    yield (b["received_at"], b["batch_id"], i, j, k), start // 1_000_000, {
                        "service": service, "count": 2, "name": s["name"] or "", "kind": s["kind"] or 0,
                        "duration_ns": (s["end_time_unix_nano"] or 0) - start}


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_first_measure_of_each_window(spark, request, which):
    folder = request.getfixturevalue(which)
    want, spans = set(), sorted(records(f"{folder}/trace_batches.parquet"), key=lambda r: r[0])
    for row in pq.read_table(f"{folder}/wide_specs.parquet").to_pylist():
        try:
            spec = parse_spec(row["spec_json"])
        except ValueError:
            continue
        paths = [f.path.strip("$.[]'") for f in spec.dimensions]
        measure = spec.measure.path.strip("$.[]'")
        known = set(paths) | {measure} - {""} <= {"service", "count", "name", "kind", "duration_ns"}
        if spec.method != "first" or not known or measure in ("service", "name"):
            continue
        found = {}
        for _, ms, record in spans:
            key = tuple(str(record[p]) for p in paths), ms // (spec.window_seconds * 1000)
            held = found.setdefault(key, [ms, record[measure] if measure else 1])
            held[0] = min(held[0], ms)
        want |= {(row["spec_id"], EPOCH + dt.timedelta(seconds=ms // 1000 + 28800), key[0], value)
                 for key, (ms, value) in found.items()}
    got = [(r.spec_id, r.timestamp, tuple(r.dims), r.value) for r in specs.multi_spec_first_job(spark, folder).collect()]
    assert want and set(got) == want and len(got) == len(want)
