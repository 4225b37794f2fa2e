import hashlib
import re

import pytest
from pyspark.sql import functions as F

from strata.llm.infilling import cut, infilled, restored
from tests.llm.documents import documents, texts


def expected(doc_id, text):
    """The definition, one unit at a time."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_text_is_cut_as_defined_and_restored(spark):
    rows = texts() + [(900 + i, f"marked {m} text", "a") for i, m in enumerate(("<P>", "<S>", "<M>"))]
    rows += [(950 + i, t, "a") for i, t in enumerate(("x", "<", "<P", "𝒳𝒴 𝒵", "\n\n", "a<>b", "é" * 50))]
    found = infilled(documents(spark, rows)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    forms = set()
    for r in found:
        got = (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"])
        assert got == expected(r["document"]["doc_id"], r["document"]["text"])
        assert r["back"] == (r["document"]["text"] or "")
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    assert infilled(documents(spark, [])).count() == 0


@pytest.mark.parametrize("text", ["", "word", "two words", "a1b2", "  "])
def test_cuts_cover_start_and_end(text):
    n = cut(text, 0, 0)[0]
    assert cut(text, 0, n) == (n, 0, len(text))


def test_a_text_of_millions_of_units_is_one_match():
    assert cut("ab, " * 1_000_000, 0, 2_999_999)[:2] == (3_000_000, 0)
