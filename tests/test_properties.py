"""Properties: the upsert over any split, order or replay of batches equals the batch form, key
counts keep every row, and passed plus failed equals the row count."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.changes import latest_per_key
from strata.operators.expectations import check_counts, key_checks
from strata.operators.keys import annotate_key_count
from strata.streaming.upsert import merge_latest

SCHEMA = "k1 bigint, k2 string, seq bigint, tie bigint, v string"

rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, "a", "A", "a "]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.integers(0, 1000),
        st.sampled_from([None, "x", "y"]),
    ),
    min_size=1,
    max_size=25,
    unique_by=lambda r: r[3],
)


def _state(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, cuts=st.lists(st.integers(0, 25), max_size=3), reverse=st.booleans(), replay=st.booleans())
def test_upsert_over_any_batches_equals_batch_form(spark, data, cuts, reverse, replay):
    bounds = sorted({0, len(data), *[c % (len(data) + 1) for c in cuts]})
    batches = [data[a:b] for a, b in zip(bounds, bounds[1:]) if data[a:b]]
    if reverse:
        batches.reverse()
    if replay:
        batches = batches + batches[:1]
    state = None
    for b in batches:
        merged = merge_latest(state, spark.createDataFrame(b, SCHEMA), ["k1", "k2"], "seq", ["tie"])
        state = spark.createDataFrame(merged.collect(), SCHEMA)
    expected = latest_per_key(spark.createDataFrame(data, SCHEMA), ["k1", "k2"], "seq", ["tie"])
    assert _state(state) == _state(expected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_key_counts_keep_rows_and_checks_add_up(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    annotated = annotate_key_count(df, ["k1", "k2"])
    assert annotated.count() == len(data)
    for r in check_counts(annotated, "bronze_t", key_checks("bronze", "t", ["k1", "k2"])).collect():
        assert r["passed_records"] + r["failed_records"] == len(data)
