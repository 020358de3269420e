"""The corpus pipeline on small made-up tables: each stage drops what it should and keeps clean documents."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def _text(seed: int, words: int = 120) -> str:
    return " ".join(f"w{k}" for k in np.random.Generator(np.random.PCG64(seed)).integers(0, 5000, words))


def _write(spark, folder, docs, items, labels=()):
    """Documents with ids from 0, each with a column named like a result of the stages."""
    rows = [(k, t, "en", None, None if t is None else len(t), "x") for k, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture()
def corpus(spark, scratch):
    passage = _text(9, 12)
    docs = [_text(1), _text(2), _text(2), f"{_text(3)} {passage} {_text(4)}", None, "", "too short", "\n".join([_text(5)] * 4),
            " ".join(_text(k, 30_000) for k in (6, 7))]
    rows = [*enumerate(docs), (0, docs[0]), (None, None)]
    return docs, _write(spark, f"{scratch}/corpus", rows, [(1, passage), (2, None), (2, "")])


def test_clean_documents_come_out_once(spark, corpus, word_tokenizer):
    docs, folder = corpus
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(got) == [0, 1, 8]
    library = Tokenizer.from_file(word_tokenizer)
    assert all(r.n_tokens == len(library.encode(docs[k], add_special_tokens=False).ids) for k, r in got.items())


def test_stages_return_the_columns_of_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[1]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus[1]).columns == docs.columns, name


def test_empty_tables(spark, scratch):
    folder = _write(spark, f"{scratch}/empty", [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
