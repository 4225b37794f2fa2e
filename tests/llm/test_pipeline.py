import pytest

import corpus_pipeline
from strata.llm import chat, encoding, exact, jobs, licenses, lines, mixing, secrets, simhash, token_counts
from strata.sources.workspace import new_run_folder
from tests.llm.documents import documents, texts


def test_stages_keep_the_columns_and_shrink_the_corpus(spark):
    tables = new_run_folder(spark, "test-tables")
    docs = documents(spark, texts())
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, quality int").write.parquet(f"{tables}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, tables)
        assert result.columns == docs.columns
    result = corpus_pipeline.run(spark, tables).collect()
    assert result and all(r["n_tokens"] == len(r["ids"]) for r in result)
    assert {r["doc_id"] for r in result} <= {i for i, text, _ in texts() if len((text or "").split()) >= 50}


MODEL = jobs.tokenizer_model()
OPERATORS = {
    "mixing": lambda docs: mixing.mixed(docs, mixing.cyclic_weights(docs)),
    "lines": lines.without_shared_lines,
    "counts": lambda docs: token_counts.token_counts(docs, MODEL),
    "encoding": lambda docs: encoding.encode_documents(docs, MODEL),
    "licences": licenses.license_notices,
    "copies": exact.exact_duplicates,
    "secrets": lambda docs: secrets.secrets(docs, secrets.train(secrets.labelled_strings(docs))),
    "near": simhash.near_duplicates,
    "without near": simhash.without_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    assert OPERATORS[name](documents(spark, [])).count() == 0


def test_no_turns_give_no_chats(spark):
    assert chat.chat_texts(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
