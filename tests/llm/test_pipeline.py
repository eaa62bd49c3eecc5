"""Every stage of the corpus pipeline on documents with something to find, odd rows and an empty table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "the copper kettle was invented near lisbon by a travelling clockmaker named ferreira during one long autumn"


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The sample tables with a benchmark item in one document, a copied document and odd rows, all made up for the test."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    source = docs.where("lang = 'en' AND length(text) > 1500").orderBy("doc_id").first()
    extra = [(-1, f"{source.text[:700]} {ITEM} {source.text[700:]}", "en"), (-2, source.text, "en"), (-3, source.text, "en"), (-4, None, None), (-5, "", None)]
    docs.unionByName(spark.createDataFrame(extra, docs.schema)).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_drop_what_they_look_for_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = _ids(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = _ids(labels.where("toxic = 1"))
    stages = dict(corpus_pipeline.STAGES)

    kept = stages["toxicity"](spark, docs, folder)
    # A third of the labelled documents have no toxic word at all.
    assert kept.columns == docs.columns and len(_ids(kept) & toxic) < 0.4 * len(toxic & everything)
    assert _ids(labels.where("toxic = 0")) & everything <= _ids(kept)

    kept = _ids(stages["language"](spark, docs, folder))
    assert {-4, -5}.isdisjoint(kept) and len(kept) > 0.95 * len(everything)

    kept = _ids(stages["near duplicates"](spark, docs, folder))
    assert -3 in kept and -2 not in kept

    kept = _ids(stages["benchmark leaks"](spark, docs, folder))
    assert everything - kept == {-1}

    pieces = stages["packing"](spark, docs, folder)
    assert _ids(pieces) == everything
    full = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.sum(F.size("ids")).alias("ids"))
    assert full.where("n > 2048 OR n <> ids").isEmpty()


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    assert [apply(spark, none, folder).count() for _, apply in corpus_pipeline.STAGES] == [0] * 5
