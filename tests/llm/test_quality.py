import random
import re
from collections import Counter

import pandas as pd

from strata.llm.quality import MEASURES, STATISTICS, judged, labelled_sample, learn_rules
from tests.llm.documents import documents, prose, texts


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = text.split("\n")
    dup = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": dup, "n_repeat_words": len(repeated)}


def test_statistics_and_fixed_limits(spark):
    rows = [r for r in texts() if len(r[1] or "") < 5_000]
    rows += [(800, "a b c a b c # < d\n\nx\nx\n x\n\n", "a"), (801, "same words again " * 40, "a")]
    found = judged(documents(spark, rows), []).collect()
    assert len(found) == len(rows)
    for row in found:
        want = expected(row["document"]["text"])
        assert {name: row[name] for name in want} == want
        failed = want["n_words"] < 50 or 2 * want["n_repeat_words"] > want["n_words"]
        assert (row["base_failed"], row["kept"]) == (failed, not failed)


def test_rules_find_bad_documents_they_were_not_trained_on(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):
        text = prose(rng, rng.randint(60, 200))
        rows.append((i, text.replace(" ", " $|") if i % 3 == 0 else text, "a"))
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    rules = learn_rules(labelled_sample(docs, labels))
    assert rules
    kept = {r["doc_id"]: r["kept"] for r in judged(docs, rules).select("doc_id", "kept").collect() if r["doc_id"] >= 600}
    assert sum(kept[i] == (i % 3 > 0) for i in kept) >= 0.97 * len(kept)


def test_without_labels_there_are_no_rules(spark):
    docs = documents(spark, [(1, "text", "a")])
    assert learn_rules(labelled_sample(docs, spark.createDataFrame([], "doc_id bigint, quality int"))) == []
    assert len(STATISTICS) == len(judged(docs, []).columns) - 4


def test_thresholds_lie_midway_between_good_and_bad():
    """One symbol in a text is far nearer to the good documents, which have none, than to the bad ones."""
    rows = [dict.fromkeys(MEASURES, 1.0) | {"symbols_per_char": 0.0 if i % 2 else 0.06 + i / 10_000, "quality": i % 2} for i in range(300)]
    rules = learn_rules(pd.DataFrame(rows))
    unseen = pd.DataFrame([dict.fromkeys(MEASURES, 1.0) | {"symbols_per_char": share} for share in (0.001, 0.05)])
    assert [any(rule.covers(unseen)[i] for rule in rules) for i in range(2)] == [False, True]


def test_few_bad_labels_among_documents_that_fail_anyway_are_enough(spark):
    """Sixty bad labels, of which half belong to documents that the fixed limits reject."""
    rng = random.Random(11)
    rows = [(i, prose(rng, rng.randint(60, 200)), "a") for i in range(400)]
    rows[:60] = [(i, prose(rng, 20) if i % 2 else rows[i][1].replace(" ", " #"), "a") for i in range(60)]
    docs = documents(spark, rows)
    rules = learn_rules(labelled_sample(docs, spark.createDataFrame([(i, int(i >= 60)) for i in range(400)], "doc_id bigint, quality int")))
    kept = {r["doc_id"]: r["kept"] for r in judged(docs, rules).select("doc_id", "kept").collect()}
    assert rules and sum(kept[i] for i in range(60)) < 6 and sum(kept[i] for i in range(60, 400)) >= 0.9 * 340


def test_a_rule_that_fails_makes_way_for_the_next():
    """One measure tells good from bad on the growing part only; another one does everywhere."""
    rows = []
    for i in range(300):
        bad = i % 5 == 0
        rows.append(dict.fromkeys(MEASURES, 1.0) | {"quality": int(not bad), "words": 100.0 - 50 * (bad if i % 3 < 2 else i % 2),
                                                    "marks_per_word": float(bad and i % 10 == 0)})
    rules = learn_rules(pd.DataFrame(rows))
    assert [r.conditions[0][0] for r in rules] == ["marks_per_word"]
