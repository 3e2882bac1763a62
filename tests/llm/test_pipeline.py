"""The corpus pipeline over sample documents: what each stage has to leave behind."""

from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import decontamination, simhash
from marketlens.llm.shared import settled
from marketlens.sources.tables import read_table


def test_stages_pass_on_what_they_keep(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    columns, before, after = docs.columns, docs.count(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = settled(stage(spark, docs, sf_small), "pipeline-test")
        after[name] = docs
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    assert after["line dedup"].count() == after["quality classifier"].count()
    assert simhash.near_duplicate_groups(after["near duplicates"]).where("not is_first").count() == 0
    overlap = decontamination.benchmark_overlap(docs, read_table(spark, sf_small, "benchmark"))
    assert overlap.where("n_hit > 0").count() == 0

    packed = settled(corpus_pipeline.STAGES[-1][1](spark, docs, sf_small), "pipeline-test")
    assert packed.select("doc_id").distinct().count() == docs.count()
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("used > 1024 or used <> end").count() == 0
