"""Text jobs over the stored tables: each reads whole tables from ``data_dir`` and returns one row per record.

The operators return texts, spans and token ids; these jobs reduce them to
counts and digests that are easy to store and to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.llm import (
    common_lines, decontaminate, exact_dedup, fill_in_middle, line_dedup, packing, pii, secret_scan, simhash,
    substring_dedup, toxicity, url_filter)

#: Which parts of the web to take without asking the models, and which never.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _listed(spans: Column) -> Column:
    """Spans (kind, start, end) as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _kind(spans: str, kind: str) -> Column:
    """An array of (start, end) with the kind beside each span."""
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines that an earlier document has, with the removed places."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which one stays."""
    marked = exact_dedup.mark_copies(_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of each document."""
    found = simhash.near_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the character models."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    known = F.concat(*(_kind(k, k) for k in pii.KINDS))
    every = F.concat(*(F.array_sort(F.concat(_kind(k, k), F.filter("discovered", _of_kind(k)))) for k in pii.KINDS))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(every).alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the documents is held out from learning, for evaluation."""
    docs, held_out = _table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").filter(~held_out))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.find_passages(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                        _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.KINDS))
    counts = (F.size(F.filter("secrets", _of_kind(k))).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS)
    order = F.transform("secrets", lambda s: F.struct(
        s["start"].alias("start"), F.coalesce(F.array_position(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"]), F.lit(0)).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.array_sort(order)).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    found = substring_dedup.drop_repeated_passages(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    return packing_digest(packing.pack_documents(_table(spark, data_dir, "documents")))


def packing_digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-middle training, with digests of the new text and the restored one."""
    return fill_in_middle.round_trips(_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents share them, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents")
    kept = common_lines.apply_bitmaps(docs, common_lines.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
