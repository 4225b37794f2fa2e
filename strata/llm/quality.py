"""Quality rules learned from labelled documents.

Sequential covering learns an ordered list of rules, each a conjunction of thresholds on text
statistics ("symbols per character above 0.08 and words below 900"). A rule is grown on one part
of the labelled sample, pruned on the other, and kept only if it is precise there; the documents
it covers leave the sample before the next rule is grown. A rule that isn't precise is dropped, and the next one
starts from another condition. The list becomes one Spark conditional
expression, so that applying it costs a few comparisons per document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.rows import SPACES, packed

SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_marks", "n_digits",
)
#: Documents that fail before any learned rule is asked.
BASE_LIMITS = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
#: The measures that rules compare with thresholds, as SQL over the statistics.
MEASURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_word_share": "n_upper_words / greatest(n_words, 1)",
    "words_per_line": "n_words / n_lines",
}


def measure(text: str | None) -> tuple[int, ...]:
    """The statistics of one text, in the order of ``STATISTICS``."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n_dup, seen = 0, set()
    lines = text.split("\n")
    for line in lines:
        if line in seen:
            n_dup += 1
        elif line.strip(SPACES):
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    n_repeat = 0
    if len(windows) < len(words) - 2:
        covered = 0
        for i, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
            if windows[window] > 1:
                n_repeat += i + 3 - max(i, covered)
                covered = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        n_dup,
        n_repeat,
        sum(map(bytes.isupper, words)),
        text.count("!") + text.count("?"),
        sum(map(text.count, "0123456789")),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=list(STATISTICS), dtype="int64")


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``document`` (the whole row), ``doc_id`` and the statistics of every document."""
    rows = packed(docs, doc_id=id_column, text=text_column)
    return rows.select("document", "doc_id", text_statistics("text").alias("s")).select("document", "doc_id", "s.*")


@dataclass(frozen=True)
class Rule:
    """Reject a document when every condition ``(measure, is_above, threshold)`` holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, table: pd.DataFrame) -> np.ndarray:
        found = np.ones(len(table), bool)
        for name, above, threshold in self.conditions:
            found &= (table[name] > threshold if above else table[name] <= threshold).to_numpy()
        return found

    def expression(self) -> Column:
        holds = F.lit(True)
        for name, above, threshold in self.conditions:
            value = F.expr(MEASURES[name])
            holds = holds & (value > threshold if above else value <= threshold)
        return holds


def _precision(covered: np.ndarray, bad: np.ndarray) -> float:
    """Share of bad documents among the covered ones, with one good document assumed."""
    return float((covered & bad).sum() / (covered.sum() + 1))


def _grow(table: pd.DataFrame, bad: np.ndarray, max_conditions: int, failed: set[tuple[str, bool]]) -> Rule:
    """Add the condition of greatest information gain until only bad documents are covered. The first
    one is none of those that ``failed`` (measure, is above)."""
    rule, covered = Rule(()), np.ones(len(table), bool)
    while len(rule.conditions) < max_conditions and (covered & ~bad).any():
        base = np.log2((covered & bad).sum() / covered.sum())
        best = (0.0, None, None)
        for name in MEASURES:
            values = table[name].to_numpy()
            for threshold in np.unique(np.quantile(values[covered], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    if not rule.conditions and (name, above) in failed:
                        continue
                    now = covered & (values > threshold if above else values <= threshold)
                    hits = (now & bad).sum()
                    if hits and (gain := hits * (np.log2(hits / now.sum()) - base)) > best[0] + 1e-9:
                        best = (gain, (name, above, float(threshold)), now)
        if best[1] is None:
            break
        name, above, threshold = best[1]
        values = table[name].to_numpy()[covered]
        # Midway between the neighbouring values, so that neither side's outermost document is the limit.
        threshold = float(values[values <= threshold].max() + values[values > threshold].min()) / 2
        rule, covered = Rule((*rule.conditions, (name, above, threshold))), best[2]
    return rule


def learn_rules(
    sample: pd.DataFrame, max_rules: int = 12, max_conditions: int = 3, min_precision: float = 0.9
) -> list[Rule]:
    """An ordered rule list from rows with one column per measure and ``quality`` (0 is bad).

    Two thirds of the rows grow rules and one third prunes and tests them. A sample with one class
    only gives no rules.
    """
    bad = sample["quality"].to_numpy() == 0
    tests = np.arange(len(sample)) % 3 == 2
    rules: list[Rule] = []
    failed: set[tuple[str, bool]] = set()
    while len(rules) < max_rules and bad[~tests].any() and not bad[~tests].all():
        grown = _grow(sample[~tests], bad[~tests], max_conditions, failed)
        prefixes = [Rule(grown.conditions[:n]) for n in range(1, len(grown.conditions) + 1)]
        if not prefixes:
            break
        rule = max(prefixes, key=lambda r: _precision(r.covers(sample[tests]), bad[tests]))
        covered = rule.covers(sample)
        held_out = covered[tests]
        if not held_out.any() or (held_out & bad[tests]).sum() < min_precision * held_out.sum():
            failed.add(grown.conditions[0][:2])
            continue
        rules.append(rule)
        sample, bad, tests = sample[~covered], bad[~covered], tests[~covered]
    return rules


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> pd.DataFrame:
    """Measures and label of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; rows with a NULL in either are left out, and so are documents that
    fail the fixed limits anyway, which have nothing to teach the rules. The chosen ids are few by
    that bound, so only their documents are measured.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
        .withColumnRenamed("doc_id", "labelled_id")
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    table = rows.select("doc_id", "quality", text_statistics("text").alias("s")).select("doc_id", "quality", "s.*").where(
        f"NOT ({BASE_LIMITS})"
    )
    measures = [F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()]
    return (
        table.select("doc_id", "quality", *measures).toPandas()
        .sort_values(["doc_id", "quality", *MEASURES], ignore_index=True)
        .sample(frac=1, random_state=0, ignore_index=True)
    )


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document with its statistics, ``base_failed`` and ``kept``.

    Documents of under 50 words, or with more than half of their words in repeated three-word
    windows, fail at once; the learned rules decide on the others. NULL and empty texts have no
    words and fail. Repeated rows are judged one by one.
    """
    verdict = F.when(F.col("base_failed"), False)
    for rule in rules:
        verdict = verdict.when(rule.expression(), False)
    return measured(docs).withColumn("base_failed", F.expr(BASE_LIMITS)).withColumn("kept", verdict.otherwise(True))
