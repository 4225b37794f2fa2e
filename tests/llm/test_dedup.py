import hashlib
import re
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from strata.llm.exact import exact_duplicates
from strata.llm.lines import LineRuns, dropped_lines, line_key, without_shared_lines
from strata.llm.simhash import fingerprint_links, near_duplicates, without_near_duplicates
from strata.sources.workspace import new_run_folder
from tests.llm.documents import documents, texts

SPACES = " \t\n\x0b\f\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected_copies():
    groups = defaultdict(list)
    for doc_id, text, _ in texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, ids[0], len(ids), n == 0, digest) for n, i in enumerate(ids))
    return want


def test_exact_duplicates(spark):
    assert Counter(map(tuple, exact_duplicates(documents(spark)).collect())) == expected_copies()


def test_hash_collisions_are_told_apart(spark):
    found = exact_duplicates(documents(spark), content_hash=lambda text: F.encode(F.substr(text, F.lit(1), F.lit(1)), "UTF-8"))
    assert Counter(map(tuple, found.collect())) == expected_copies()


def test_shared_lines_stay_in_one_document(spark):
    rows = texts()
    holders = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(SPACES))].add(-1 if doc_id is None else doc_id)
    want = Counter()
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = lower(line.strip(SPACES))
            if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == (-1 if doc_id is None else doc_id):
                kept.append(line)
        want[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert sum(n * k[2] for k, n in want.items()) >= 8
    found = without_shared_lines(documents(spark)).select("doc_id", "n_lines", "n_dropped", "kept_text")
    assert Counter(map(tuple, found.collect())) == want


def test_rows_without_an_id_drop_only_their_own_lines(spark):
    shared = [f"line {i} is held by another document" for i in range(20)]
    texts = spark.createDataFrame([(i, None, line) for i, line in enumerate(shared)], "row bigint, doc_id bigint, text string")
    held = texts.select(F.unhex(F.md5(line_key(F.col("text")))).alias("line"), F.lit(7).cast("bigint").alias("holder"))
    found = dropped_lines(texts, held, 10).select("row", F.size("drops").alias("n")).collect()
    assert {r["row"]: r["n"] for r in found} == dict.fromkeys(range(20), 1)


def test_line_runs_merge_and_keep_the_first_holder(spark):
    runs = LineRuns(spark, new_run_folder(spark, "test-runs"), fanout=2)
    for number in range(5):
        lines = [(bytes([line]), number) for line in range(number, number + 3)]
        runs.add(spark.createDataFrame(lines, "line binary, holder bigint"))
    assert runs.runs() == [(0, 3), (4, 4)]
    held = {row["line"][0]: row["holder"] for row in runs.read().collect()}
    assert held == {0: 0, 1: 0, 2: 0, 3: 1, 4: 2, 5: 3, 6: 4}


def simhash(text, n=3):
    words = lower(text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, max_bits):
    """Smallest position reachable over links, by comparing all pairs."""
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if (a ^ b).bit_count() <= max_bits:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates(spark):
    rows = [r for r in texts() if len(r[1] or "") < 5_000]
    prints = [simhash(text) for _, text, _ in rows]
    label = components(prints, 3)
    ids = defaultdict(list)
    for (doc_id, _, _), c in zip(rows, label, strict=True):
        ids[c] += [] if doc_id is None else [doc_id]
    want = Counter((r[0], p, min(ids[c], default=None)) for r, p, c in zip(rows, prints, label, strict=True))
    found = near_duplicates(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in found) == want
    kept = without_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    want_ids = sorted(min(ids[c], default=-1) for c in set(label))
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in kept.collect()) == want_ids


def test_links_in_large_tries_are_split_without_loss(spark):
    """Chains of fingerprints that differ in 1 to 3 bits, among others far from them."""
    rng = __import__("random").Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for value in values[:20]:
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
            values.append(value)
    values = sorted(set(values))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    frame = spark.createDataFrame(signed, "fingerprint bigint").repartition(5)
    want = components(values, 3)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for limit, rows in ((1_000_000, "10000"), (1_000_000, "2"), (3, "7")):
        spark.conf.set(batch_rows, rows)
        parent = list(range(len(values)))
        place = {v: i for i, v in enumerate(values)}
        links = [(place[r["a"] % (1 << 64)], place[r["b"] % (1 << 64)]) for r in fingerprint_links(frame, 3, limit).collect()]
        for _ in values:
            for a, b in links:
                parent[a] = parent[b] = min(parent[a], parent[b])
        assert parent == want
    spark.conf.unset(batch_rows)
