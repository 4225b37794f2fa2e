import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from strata.llm.mixing import cyclic_weights, draw, mixed, shard_quotas, targets
from tests.llm.documents import documents, texts


def reshared(sizes, weights, max_repeats=3):
    """Share the total by weight, cap, and share the excess again until nothing is left."""
    target, open_, rest = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while rest > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += rest * weights[s] / total
        rest = sum(max(0, target[s] - max_repeats * sizes[s]) for s in open_)
        capped = {s for s in open_ if target[s] >= max_repeats * sizes[s]}
        for s in capped:
            target[s] = max_repeats * sizes[s]
        open_ -= capped
    return target


def test_targets_reshare_what_capped_sources_leave(spark):
    for sizes in ({"a": 5, "b": 1000, "c": 40, None: 3}, {"a": 10, "b": 10}, {"a": 0, "b": 7}, {"a": 0}):
        rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
        weights = {r["source"]: r["weight"] for r in cyclic_weights(rows).collect()}
        ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
        assert weights == {s: i % 3 + 1 for i, s in enumerate(ordered)}
        with_weights = rows.withColumn("weight", F.lit(0.0)).collect()
        frame = spark.createDataFrame([(r["source"], r["size"], weights[r["source"]]) for r in with_weights], "source string, size bigint, weight double")
        found = {r["source"]: r["target"] or 0.0 for r in targets(frame).collect()}
        want = reshared(sizes, weights)
        assert all(abs(found[s] - want[s]) < 1e-6 * max(1, want[s]) for s in sizes), (found, want)


def test_shards_share_out_every_block(spark):
    quotas = {0: 500, 1: 0, 2: 37, 3: 3}
    sources = spark.createDataFrame(list(quotas.items()), "number int, quota bigint")
    shares = shard_quotas(sources, 6).collect()
    by_source, by_shard = Counter(), Counter()
    for row in shares:
        by_source[row["number"]] += row["blocks"]
        by_shard[row["shard"]] += row["blocks"]
    assert {n: by_source[n] for n in quotas} == quotas
    assert sorted(by_shard) == list(range(6)) and max(by_shard.values()) - min(by_shard.values()) <= 2
    assert len({r["blocks"] for r in shares if r["number"] == 2}) > 1


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [r for r in texts() if len(r[1] or "") < 5_000]
    docs = documents(spark, rows)
    drawn = draw(docs, cyclic_weights(docs), shard_words=700).select("document.doc_id", "document.source", "size", "source_size", "target", "shards")
    found = drawn.collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((i, len((t or "").encode().split())) for i, t, _ in rows)
    taken, target, smallest = defaultdict(int), {}, defaultdict(lambda: 10**9)
    for r in found:
        assert len(r["shards"]) <= 3
        taken[r["source"]] += r["size"] * len(r["shards"])
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= max(60, 0.1 * target[s]) for s in target), (taken, target)
    again = draw(docs.repartition(7), cyclic_weights(docs), shard_words=700).select("document.doc_id", "document.source", "size", "source_size", "target", "shards")
    assert Counter(map(str, again.collect())) == Counter(map(str, found))
    output = mixed(docs, cyclic_weights(docs), shard_words=700)
    assert output.columns == docs.columns
    assert output.count() == sum(len(r["shards"]) for r in found)


def test_a_long_document_leaves_no_gap(spark):
    """Short documents of later blocks make up for one that is longer than its source's target."""
    rows = [(i, f"{i} " + "word " * (49 + i % 50), "a") for i in range(300)]
    docs = documents(spark, [*rows, (900, "long " * 25_000, "a"), (901, "other " * 14_000, "b")])
    found = draw(docs, cyclic_weights(docs), shard_words=5_000).select("document.source", "size", "target", "shards").collect()
    taken = sum(r["size"] * len(r["shards"]) for r in found if r["source"] == "a")
    target = next(r["target"] for r in found if r["source"] == "a")
    assert 0 <= target - taken < 50, (taken, target)


def test_small_sources_come_as_near_as_any_choice_of_documents(spark):
    rng = random.Random(9)
    rows = [(i, f"{i} " + "word " * (rng.choice([40, 150, 700]) + rng.randint(0, 60)), f"s{i % 12:02}") for i in range(96)]
    docs = documents(spark, rows)
    found = draw(docs, cyclic_weights(docs)).select("document.source", "size", "source_size", "target", "shards").collect()
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        target, size = own[0]["target"], own[0]["source_size"]
        rest = target - target // size * size
        best = min(abs(rest - sum(s)) for n in range(len(own) + 1) for s in combinations([r["size"] for r in own], n))
        assert abs(abs(target - sum(r["size"] * len(r["shards"]) for r in own)) - best) < 1
