"""The corpus pipeline, stage by stage, on the smallest documents."""

from __future__ import annotations

import os
import sys

import pytest
import sentencepiece

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

from geoweave.llm import decontaminate, simhash, toxicity


@pytest.fixture(scope="module")
def results(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    tables = [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(corpus_pipeline.stored(stage(spark, tables[-1], base), "pipeline-test"))
    return base, tables


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_each_stage_drops_what_its_operator_finds(spark, results):
    base, (docs, mild, single, clean, redacted, tokens) = results
    scores = toxicity.toxicity_scores(spark, base)
    assert ids(docs) - ids(mild) == ids(scores.filter("predicted = 1")) != set()
    prints = simhash.add_fingerprints(mild, keep=["doc_id"])
    groups = simhash.group_near_duplicates(prints)
    assert ids(single) == {r["component_id"] for r in groups.collect()} != ids(mild)
    found = decontaminate.find_passages(single, spark.read.parquet(f"{base}/benchmark.parquet"), keep=["doc_id"])
    assert ids(single) - ids(clean) == {r["doc_id"] for r in found.collect() if r["hits"]} != set()
    assert mild.columns == single.columns == clean.columns == redacted.columns == docs.columns
    assert ids(redacted) == ids(clean) == ids(tokens)
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert any(texts[r["doc_id"]] != r["text"] for r in redacted.collect())


def test_ids_and_texts_agree(results):
    *_, redacted, tokens = results[1]
    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = {r["doc_id"]: r["text"] or "" for r in redacted.collect()}
    for r in tokens.collect():
        expected = model.encode(texts[r["doc_id"]], add_bos=True, add_eos=True)
        assert r["ids"] == expected and r["decoded"] == model.decode(expected)


def test_the_whole_run_gives_the_last_table(spark, results):
    base, tables = results
    assert ids(corpus_pipeline.run(spark, base)) == ids(tables[-1])
