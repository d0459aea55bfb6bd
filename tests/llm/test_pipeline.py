"""The whole corpus pipeline on odd rows and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerocast.llm.byte_bpe import decode
from aerocast.session import work_dir


def run_on(spark, docs):
    folder = work_dir(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


@pytest.fixture(scope="module")
def prose(spark, odd_docs):
    """Made-up sentences in two languages, with copies, beside the odd rows."""
    english = "the weather station reports every five minutes and the wind is number {0} of the day {0}"
    french = "la station envoie ses mesures toutes les cinq minutes et le vent est le numéro {0} du jour {0}"
    rows = [(100 + k, (english if k % 2 else french).format(k // 4 * 4 + k % 2), "en" if k % 2 else "fr", "abc"[k % 3], k) for k in range(120)]
    return odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema))


def test_odd_rows(spark, prose):
    found = run_on(spark, prose)
    assert found.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    rows = decode(found).collect()
    assert rows and all(row.n_tokens == len(row.ids) > 0 and row.lang for row in rows)
    given = {row.text for row in prose.collect() if row.text and any(map(str.isalpha, row.text))}
    assert {row.decoded.decode() for row in rows} <= given


def test_columns_of_the_stages_names(spark, prose):
    """Columns that came with the documents are not overwritten on the way."""
    extra = prose.withColumns({"score": F.col("n_chars") * 10, "lang_pred": F.lit("mine"), "found": F.lit(7)})
    docs = corpus_pipeline.identify_language(spark, extra, "")
    assert docs.columns == extra.columns
    assert docs.where("score != n_chars * 10 or lang_pred != 'mine' or found != 7 or lang is null").count() == 0
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == extra.columns
    assert run_on(spark, extra).count() > 0


def test_empty_table(spark, no_docs):
    assert run_on(spark, no_docs).count() == 0
