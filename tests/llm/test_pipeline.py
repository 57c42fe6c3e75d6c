"""The corpus pipeline, stage by stage and as a whole, on small folders of tables.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from docmart.llm import byte_bpe
from docmart.session import new_run_dir
from tests.llm.test_operators import DOCS, prose

LABELS = "doc_id long, quality int, toxic int, text string"


def stored_folder(spark, documents, labels):
    folder = new_run_dir(spark, "test-corpus")
    spark.createDataFrame(documents, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus(spark):
    """Good prose in even ids, symbol junk in every fourth odd one, then odd rows."""
    junk = lambda i: prose(i).replace(" ", " ### $$ ")
    rows = [(i, junk(i) if i % 4 == 1 else prose(i), "en" if i % 3 else "de", "s", "x", i) for i in range(120)]
    odd = [(200, prose(2), "en", "s", "x", 1), (2, prose(2), "en", "s", "x", 2), (201, None, None, None, None, None),
           (202, "", "en", None, "x", 1), (None, prose(777), "xx", "s", "x", 1),
           (203, "Card 4111 1111 1111 1111. " + prose(9, 20_000), "en", "s", "x", 1)]
    labels = [(i, int(i % 4 != 1), 0, "x") for i in range(120)] + [(None, 1, 0, None), (5, None, None, None), (999, 1, 1, "x")]
    return stored_folder(spark, rows + odd, labels)


def test_stages_keep_columns_and_take_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good, once, private, balanced, tokens = (stage(spark, docs, corpus) for _, stage in corpus_pipeline.STAGES)
    for out in (good, once, private, balanced):
        assert out.columns == docs.columns
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    assert not kept & {i for i in range(120) if i % 4 == 1} and {i for i in range(120) if i % 4 != 1} <= kept
    ids = [r.doc_id for r in once.select("doc_id").collect()]
    assert ids.count(2) == 1 and 200 not in ids and len({201, 202} & set(ids)) == 1
    texts = {r.doc_id: r.text for r in private.collect()}
    assert len(texts[203]) == len("Card 4111 1111 1111 1111. " + prose(9, 20_000)) and "4111 1111 1111" not in texts[203]
    assert texts[201] is None and texts[202] == "" and texts[4] == prose(4)
    assert {r.doc_id for r in balanced.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
    assert tokens.count() == docs.count()


def test_whole_run_gives_decodable_tokens(spark, corpus):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    bpe = byte_bpe.ByteBpe(byte_bpe.read_vocabulary())
    assert bpe.decode(np.array(rows[4].ids)).decode() == prose(4) and rows[4].n_tokens == len(rows[4].ids)
    assert 1 not in rows and 200 not in rows


def test_empty_tables_give_empty_results(spark, corpus):
    assert corpus_pipeline.run(spark, stored_folder(spark, [], [])).count() == 0
    # Without labels nothing tells good from bad, so nothing is dropped for quality.
    unlabelled = stored_folder(spark, [(1, prose(1), "en", "s", "x", 1)], [])
    assert corpus_pipeline.run(spark, unlabelled).count() >= 1
