"""Decoding, flattening and service resolution on hand-built payloads."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanfold.operators.flatten import span_rows
from spanfold.sources.otlp import NULL_VALUE, UNDECODABLE, decode_one, decode_payloads, traces_data_class

FIXTURE = "0a260a170a150a0c736572766963652e6e616d6512050a03617069120b120939ffc9ff3c1710a617"


def encode(resources):
    """resources: list of (attrs or None, [[start_ns, ...] per scope])."""
    msg = traces_data_class()()
    for attrs, scopes in resources:
        rs = msg.resource_spans.add()
        if attrs is not None:
            rs.resource.SetInParent()
            for key, value in attrs:
                kv = rs.resource.attributes.add(key=key)
                if isinstance(value, str):
                    kv.value.string_value = value
                elif isinstance(value, int):
                    kv.value.int_value = value
        for starts in scopes:
            ss = rs.scope_spans.add()
            for ns in starts:
                ss.spans.add(start_time_unix_nano=ns, name="op")
    return msg.SerializeToString()


def spans_of(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, value binary")
    dec = decode_payloads(df, "value").where(F.col("decode_error").isNull())
    return span_rows(dec, ["id"]).orderBy("id", "resource_index", "scope_index", "span_index").collect()


def test_fixture_payload():
    status, rows = decode_one(bytes.fromhex(FIXTURE))
    assert status is None
    assert rows[0]["resource"]["attributes"][0]["value"]["string_value"] == "api"
    assert rows[0]["scope_spans"][0]["spans"][0]["start_time_unix_nano"] == 1704067200999999999


def test_bad_payloads():
    assert decode_one(None)[0] == NULL_VALUE
    assert decode_one(b"\xff")[0] == UNDECODABLE
    assert decode_one(bytes.fromhex(FIXTURE)[:-3])[0] == UNDECODABLE
    assert decode_one(b"") == (None, [])


def test_service_rules(spark):
    payloads = [
        encode([([("service.name", "api")], [[1, 2], [3]])]),                 # 3 spans of api
        encode([(None, [[4]])]),                                               # no resource
        encode([([("host", "h")], [[5]])]),                                    # no service.name
        encode([([("service.name", "a"), ("service.name", "b")], [[6]])]),    # last wins
        encode([([("service.name", 42)], [[7]])]),                             # not a string
        encode([([("service.name", "x")], [[8]]), ([("other", "y")], [[9]])]),  # second unnamed
        encode([([("service.name", "e")], [])]),                               # no scopes
        encode([([("service.name", "e")], [[]])]),                             # empty scope
        encode([([("service.name", " pad ")], [[10, 10]])]),                   # same span twice
        b"",
    ]
    got = [(r.id, r.service, r.event_ms) for r in spans_of(spark, payloads)]
    assert got == [(0, "api", 0), (0, "api", 0), (0, "api", 0), (1, "_unknown", 0), (2, "_unknown", 0),
                   (3, "b", 0), (4, "", 0), (5, "x", 0), (5, "_unknown", 0), (8, " pad ", 0), (8, " pad ", 0)]


def test_event_ms_from_fixture(spark):
    (row,) = spans_of(spark, [bytes.fromhex(FIXTURE)])
    assert row.service == "api" and row.event_ms == 1704067200999


service_names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)
resources = st.lists(st.tuples(st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(["service.name", "k"]),
                                                                        service_names), max_size=3)),
                               st.lists(st.lists(st.integers(0, 2**62), max_size=3), max_size=3)), max_size=3)


@settings(max_examples=20, deadline=None)
@given(st.lists(resources, min_size=1, max_size=4))
def test_decode_inverts_encode(spark, batch):
    payloads = [encode(r) for r in batch]
    got = [(r.id, r.resource_index, r.scope_index, r.span_index, r.service, r.event_ms)
           for r in spans_of(spark, payloads)]
    want = []
    for i, res in enumerate(batch):
        for ri, (attrs, scopes) in enumerate(res):
            names = [v for k, v in (attrs or []) if k == "service.name"]
            service = names[-1] if names else "_unknown"
            for si, starts in enumerate(scopes):
                for pi, ns in enumerate(starts):
                    want.append((i, ri, si, pi, service, ns // 1_000_000))
    assert got == want
