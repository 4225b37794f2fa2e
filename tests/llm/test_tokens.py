import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from strata.llm.encoding import _groups, decoded, encode_documents, round_trips
from strata.llm.jobs import tokenizer_model
from strata.llm.token_counts import PieceCounter, token_counts
from tests.llm.documents import documents, texts


def unigram_model():
    """The same pieces as a unigram model, with whole-number scores made up for the test that tie often."""
    spec = proto.ModelProto.FromString(tokenizer_model())
    spec.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for piece in spec.pieces:
        if piece.type == proto.ModelProto.SentencePiece.NORMAL:
            piece.score = -4 - len(piece.piece) // 3 - sum(map(ord, piece.piece)) % 3
    return spec.SerializeToString()


@pytest.mark.parametrize("model", [tokenizer_model(), unigram_model()], ids=["bpe", "unigram"])
def test_ids_counts_and_round_trip_equal_the_tokenizer(spark, model):
    rng = random.Random(1)
    parts = ["a", "  ", " ", "the", "ing", "\n", "é", "漢", "1", "23", "     ", "xxxxx", "\t", "😀", "tion", "́", "''"]
    rows = [r for r in texts() if len(r[1] or "") < 5_000]
    rows += [(1000 + i, "".join(rng.choices(parts, k=120)), "a") for i in range(80)]
    rows += [(2000 + n, " " * n + "the", "a") for n in range(30)] + [(3000, "ab" * 20_000, "a")]
    docs = documents(spark, rows)
    tokenizer = SentencePieceProcessor(model_proto=model)
    want = {(doc_id, text): tokenizer.encode(text or "") for doc_id, text, _ in rows}
    encoded = encode_documents(docs, model).withColumn("decoded", decoded(F.col("ids"), model)).collect()
    assert sorted((r["doc_id"] or -1, r["ids"]) for r in encoded) == sorted((r[0] or -1, want[r[0], r[1]]) for r in rows)
    assert sorted(r["decoded"] for r in encoded) == sorted(text or "" for _, text, _ in rows)
    both = round_trips(docs, model).collect()
    assert sorted(map(str, both)) == sorted(map(str, encoded))
    counts = sorted((r["doc_id"] or -1, r["n_tokens"]) for r in token_counts(docs, model).collect())
    assert counts == sorted((r["doc_id"] or -1, len(r["ids"])) for r in encoded)


def test_texts_are_encoded_a_few_megabytes_at_a_time():
    """What a worker holds grows with the words of a group, so groups stay small whatever the batch."""
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": ["word " * 20_000] * 100})
    groups = list(_groups(batch))
    assert sum(g.num_rows for g in groups) == 100
    assert max(g.num_rows for g in groups) * 100_000 < 3_000_000


def test_counting_long_words_keeps_little_memory():
    """Texts without spaces, made up for the test, are one word each."""
    counter = PieceCounter(tokenizer_model())
    rng = random.Random(3)
    word = "".join(rng.choices("漢字語文本一二三", k=1_000_000))
    counter.count(word[:1000])
    tracemalloc.start()
    for start in range(0, len(word), 100_000):
        counter.count(word[start : start + 100_000])
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.reset_peak()
    assert counter.count(word) > 0
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1 << 20 and peak < 40 * len(word)
