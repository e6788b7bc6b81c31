"""The operations of this package applied to whole corpus tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tidemark.llm import credentials, decontaminate, fingerprints, language_model, merkle, near_copies as copies, packing, quality, topk, toxicity, warc, whitening
from tidemark.llm.ranges import range_starts
from tidemark.session import run_dir, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold 13-word passages of the benchmark, and how much of them those passages make up."""
    index = stored(decontaminate.build_index(table(spark, folder, "documents")), "positional-index")
    found = decontaminate.contamination(decontaminate.match_items(index, table(spark, folder, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans, and all spans."""
    found = credentials.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = [rule.kind for rule in (credentials.ASSIGN, credentials.ACCESS, credentials.HEX)]
    return found.select(
        "doc_id",
        *[count(kind) for kind in basic],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and list the records that read back."""
    archive = run_dir(spark, "warc")
    files = stored(warc.write_archives(warc.with_revisits(table(spark, folder, "pages")), archive), "warc-files")
    records = warc.read_archives(files, archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors with the largest integer inner product for every hundredth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = table(spark, folder, "embeddings").filter(finite).select("vec_id", whole.alias("vector"))
    return topk.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def remainder(id_column: str, by: int) -> Column:
    """CRC-32 of the id as text, modulo ``by``: splits documents into folds that never change."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % by


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled ones outside the held-out fold."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.filter(remainder("doc_id", 5) != 0))
    return _predicted(quality.score_quality(docs, model), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out fold."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(remainder("doc_id", 5) != 0))
    return _predicted(toxicity.score_toxicity(docs, model), 0.5)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model learned from six of seven folds."""
    docs = table(spark, folder, "documents").withColumn("held_out", remainder("doc_id", 7) == 2)
    model = language_model.fit_language_model(docs.filter(~F.col("held_out")))
    scores = language_model.score_texts(docs, model)
    return scores.select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return copies.near_copy_groups(table(spark, folder, "documents")).withColumnRenamed("n_ngrams", "n_shingles")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in a hash tree over all of them, checked against documents of which some were altered."""
    docs = table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    original, length = leaf(F.col("n_chars")), F.col("n_chars")
    found = F.when(remainder("doc_id", 7) == 0, leaf(length + 1)).otherwise(original)
    proofs = merkle.with_proofs(docs.select("doc_id", "lang", original.alias("leaf"), found.alias("found_leaf")))
    folded = merkle.fold(F.col("found_leaf"), F.col("path"))
    proofs = proofs.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


@F.arrow_udf(BinaryType())
def _deflated(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.compress(text.encode(), 1) for text in texts.to_pylist()], pa.binary())


@F.arrow_udf(StringType())
def _edited(texts: pa.Array, following: pa.Array) -> pa.Array:
    """Deflated texts whose last quarter is replaced by the start of the next one."""
    found = []
    for own, other in zip(texts, following):
        text = zlib.decompress(own.as_py()).decode()
        new = len(text) // 4
        found.append(text[: len(text) - new] + (zlib.decompress(other.as_py()).decode()[:new] if new else ""))
    return pa.array(found, pa.string())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form whose last quarter comes from the next document."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    starts = range_starts(docs, "doc_id")
    docs = fingerprints.with_fingerprints(docs.withColumns({"n_chars": F.length("text").cast("long"), "deflated": _deflated("text")}), keep=False)
    docs = fingerprints.with_next(docs, "doc_id", ["deflated", "fingerprint"], starts).withColumn("edited", _edited("deflated", "next_deflated"))
    docs = docs.drop("deflated", "next_deflated").withColumn("edited_sha256", F.sha2("edited", 256))
    docs = fingerprints.with_fingerprints(docs, "edited", "edited_fingerprint", keep=False)
    return docs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest components of every vector, whitened, with vectors rounded to 64ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    vectors = table(spark, folder, "embeddings").filter(finite).select("vec_id", whole.alias("vector"))
    model = whitening.fit_whitening(vectors, components=16)
    white = whitening.whiten(vectors, model)
    return white.select(
        "vec_id",
        "component",
        F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        "explained",
        F.lit(model.identity_error).alias("identity_error"),
    )
