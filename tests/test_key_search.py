"""Key searches against brute-force versions on small tables."""

import random
from itertools import combinations, pairwise

import pytest

from strata.jobs import key_search, monitor
from strata.operators import key_search as operators
from strata.operators.change_points import change_points
from strata.operators.key_search import candidate_keys, missing_numbers, near_equal_keys
from tests.helpers import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (key_search.near_equal_keys_job, key_search.NEAR_EQUAL_KEYS_SQL),
    (key_search.missing_change_numbers, key_search.MISSING_CHANGE_NUMBERS_SQL),
    (monitor.check_change_points, monitor.CHECK_CHANGE_POINTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, tables_dir(sf)), duck(tables_dir(sf)), sql)


def _smallest_keys(rows, n_columns):
    keys = []
    for size in range(1, n_columns + 1):
        for s in combinations(range(n_columns), size):
            values = [tuple(r[i] for i in s) for r in rows]
            if rows and not any(set(k) <= set(s) for k in keys) and all(None not in v for v in values) and len(set(values)) == len(rows):
                keys.append(s)
    return {tuple("abcdef"[i] for i in k) for k in keys}


@pytest.mark.parametrize("seed,values", [(0, 3), (1, 4), (2, 6), (3, 2)])
def test_candidate_keys_equal_trying_all_sets(spark, seed, values):
    rng = random.Random(seed)
    rows = list({tuple(rng.randrange(values) for _ in range(5)) for _ in range(40)})
    rows = [(*r, None if i == 3 else i) for i, r in enumerate(rows)]
    table = spark.createDataFrame([(*r, float(i), [i]) for i, r in enumerate(rows)], "a int, b int, c int, d int, e int, f int, x double, y array<int>")
    found = candidate_keys(table)
    assert len(found) == len(set(found)) and set(found) == _smallest_keys(rows, 6)


def test_tables_without_candidate_keys(spark):
    assert candidate_keys(spark.createDataFrame([], "a int")) == []
    assert candidate_keys(spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")) == []
    assert candidate_keys(spark.createDataFrame([(1, None)], "a int, `b.c` string")) == [("a",)]


def test_most_rows_are_compared_by_hash_only(spark, monkeypatch):
    table, repeats, compared = spark.range(5000).selectExpr("id", "repeat(string(id), 20) AS note"), operators._repeats, []
    monkeypatch.setattr(operators, "HASHED_FROM", 1000)
    monkeypatch.setattr(operators, "_repeats", lambda rows, columns: compared.append(rows.count()) or repeats(rows, columns))
    assert set(candidate_keys(table)) == {("id",), ("note",)}
    assert compared and max(compared) < 500


def test_one_repeated_row_among_many_is_found(spark, monkeypatch):
    monkeypatch.setattr(operators, "HASHED_FROM", 1000)
    for again in (17, 4000):
        assert candidate_keys(spark.range(5000).unionByName(spark.range(again, again + 1))) == []


def _edits(a, b):
    """0, 1, or 2 for any more."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1:
        return 2
    return 1 if any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b))) else 2


def test_near_equal_keys_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    keys = [(rng.choice([1, 2, None]), rng.choice([None, "".join(rng.choice("aAb‐ é") for _ in range(rng.randint(0, 5)))])) for _ in range(250)]
    want = set()
    known = {k for k in keys if None not in k}
    for (g, a), (h, b) in combinations(sorted(known), 2):
        if g == h and (n := _edits(a.lower(), b.lower())) <= 1:
            want.add((g, a, b, n, keys.count((g, a)), keys.count((h, b))))
    found = near_equal_keys(spark.createDataFrame(keys, "g bigint, t string"), "g", "t").collect()
    assert len(found) == len(want) > 50 and set(map(tuple, found)) == want


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_missing_numbers_equal_a_sequential_scan(spark, width):
    rng = random.Random(5)
    numbers = [rng.randint(-60, 60) for _ in range(50)] + [1000, None]
    found = missing_numbers(spark.createDataFrame([(n,) for n in numbers], "n bigint"), "n", width).collect()
    present = sorted(set(numbers) - {None})
    assert sorted(map(tuple, found)) == [(a + 1, b - 1, b - a - 1) for a, b in pairwise(present) if b > a + 1]


def test_planted_shifts_are_found_and_steady_series_left_alone(spark):
    rng = random.Random(6)
    series = [("shift", d, rng.random() + (d > 20)) for d in range(1, 41)] + [("steady", d, rng.random()) for d in range(1, 41)]
    series += [("one", 1, 0.5), ("flat", 1, 0.5), ("flat", 2, 0.5)]
    found = {r["g"]: r for r in change_points(spark.createDataFrame(series, "g string, d int, x double"), ["g"], "d", "x").collect()}
    assert set(found) == {"shift", "steady", "flat"}
    assert found["shift"]["change_at"] == 21 and found["shift"]["p_value"] < 0.001 < 0.05 < found["steady"]["p_value"]
    assert (found["flat"]["change_at"], found["flat"]["p_value"]) == (2, 1.0)
