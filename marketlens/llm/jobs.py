"""Text jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (conversation_repair, decontamination, line_rules, line_spread, minmax_hash, packing,
                            periodic_runs, quality_model, secret_scan, simhash, toxic_spans, url_rules, warc)
from marketlens.sources.tables import read_table

# A document below this chance of being good is rejected.
MIN_QUALITY = 0.5
# A document from this score on counts as toxic.
MIN_TOXICITY = 0.3
# Sites and sections to allow or block: (verdict, host with its subdomains, start of the path).
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is good text, and whether to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_model.with_quality(docs, quality_model.fit_quality_model(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= MIN_QUALITY).alias("kept"))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and the verdict of the line rules."""
    judged = line_rules.judge_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten or more sites share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return line_spread.remove_shared_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back: payload size, digest and record type of each."""
    records = warc.archive_round_trip(read_table(spark, folder, "pages"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          "refers_to")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark text, and the items they come from."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending spans of each document.

    A quarter of the documents, by a hash of their id, is held out of training
    so that the scores can be validated on it.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxic_spans.fit_toxicity_model(docs, labels)
    return toxic_spans.with_toxicity(docs, model).select(
        "row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"), "spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of each page's address, with the rule that decided it."""
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where all of them are."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("row.doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), packing.default_rank_file())
    return packed.withColumnRenamed("id", "doc_id")


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document among those that share 80 % of their word pairs, and whether it is the one to keep."""
    groups = minmax_hash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document of ``docs (doc_id, text)``: their number, the strongest one, and digests.

    The strongest run holds most periods; of equal ones, the first, then the one of the shorter period.
    """
    found = periodic_runs.with_runs(docs.select("doc_id", "text"), "text")
    stronger = lambda a, b: (F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                             .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
                             .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int"))
                             .otherwise(F.signum(a["period"] - b["period"]).cast("int")))
    best = F.get(F.array_sort("runs", stronger), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[f].cast("string") for f in (
        "start", "length", "period")]), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each conversation of ``turns``.

    The digest is over all of a conversation's text, so this text is gathered in one row.
    """
    plans, repaired = conversation_repair.repair_conversations(turns)
    line = F.struct("place", "step", F.concat_ws(":", "role", "text").alias("line"))
    lines = F.array_sort(F.collect_list(line))
    digests = repaired.groupBy(F.col("conv_id").alias("of")).agg(F.sha2(F.array_join(lines["line"], "\n"), 256).alias("digest"))
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
