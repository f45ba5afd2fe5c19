"""The corpus operators applied to whole tables of a folder, one result row per input row unless said otherwise."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import ship_by_value, shipped
from orrery.llm import chat, jaccard_join, kernel_quality, merkle_manifest, poisson_mixing, quality, record_files, secret_scan, toxicity, warc
from orrery.llm.bpe import ByteLevelCodec
from orrery.llm.conversation_repair import repair_conversations
from orrery.llm.embedding_links import linked_embeddings
from orrery.llm.tables import written

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON description, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    groups = jaccard_join.similar_groups(
        _table(spark, tables_dir, "documents"), size=3, threshold=jaccard_join.Threshold(90, 100)
    )
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to binary record files, and describe each record as read back."""
    documents = _table(spark, tables_dir, "documents")
    index = record_files.write_token_files(documents, _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    read = record_files.read_token_files(record_files.with_starts(index))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they are."""
    documents = _table(spark, tables_dir, "documents")
    network = secret_scan.fit_network(documents)
    found = documents.select("doc_id", secret_scan.secret_spans(F.col("text"), network).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "network")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text they decode to, as digests."""
    codec = shipped(spark, ByteLevelCodec(_tokenizer("byte_bpe_50k.json")))

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        own, rows = codec(), []
        for ids in own.encode(texts):
            listed = ",".join(map(str, ids.tolist()))
            rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        columns = list(zip(*rows)) if rows else [[]] * 3
        kinds = [pa.int64(), pa.string(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return _table(spark, tables_dir, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.9, grouped; one of each group is kept."""
    groups = linked_embeddings(_table(spark, tables_dir, "embeddings"), threshold=0.9)
    return groups.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents replicated so that each source weighs as much as the square root of its size; a row per copy."""
    documents = _table(spark, tables_dir, "documents")
    return poisson_mixing.mix_sources(documents, poisson_mixing.tempered_weights(documents))


def conversation_digests(conversations: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()) -> DataFrame:
    """Format conversations and describe each from the formatted text: its turns, and what counts for the loss."""
    made = chat.format_conversations(conversations, template).select(
        "conversation", "valid",
        chat.training_text(F.col("segments")).alias("formatted"), chat.loss_text(F.col("segments"), template).alias("loss"),
    )
    turns = chat.read_turns(F.col("formatted"), template)
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("*", turns.alias("turns")).select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def page_derivatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write text and metadata records for all pages as archived responses; one row per record written."""
    pages = _table(spark, tables_dir, "pages").select(
        F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit("1970-01-01T00:00:00Z").alias("date"),
        F.lit("Content-Type: text/html; charset=utf-8").alias("http_headers"),
        "html",
    )
    index = warc.write_derivatives(pages)
    page = F.regexp_extract("source_id", r"^<urn:page:(-?\d+)>$", 1)
    return index.select(F.when(page != "", page.cast("long")).alias("page_id"), "*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(documents, _table(spark, tables_dir, "labels"))
    return documents.select("doc_id", quality.judge_quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the fifth of the labels that is held out."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned without the fifth of the labels that is held out."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    measured = written(documents.select("doc_id", kernel_quality.statistics(F.col("text")).alias("x")), "text-statistics")
    model = kernel_quality.fit_kernel(measured, labels.where(~held_out))
    scored = measured.select("doc_id", held_out.alias("held_out"), kernel_quality.kernel_score(F.col("x"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: What the manifest of the documents covers.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_proofs(documents: DataFrame, now: DataFrame) -> DataFrame:
    """Take a manifest of ``documents`` and prove each of them against the rows as they are ``now``."""
    manifest = merkle_manifest.build_manifest(documents, DOCUMENT_COLUMNS)
    proved = merkle_manifest.verify(now, manifest, DOCUMENT_COLUMNS)
    return proved.select(
        F.col("id").alias("doc_id"), "leaf", F.col("top").alias("subroot"), F.lit(manifest.root).alias("root"), "proof_sha256", "folded_root", "verified"
    )


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, the repaired turns as a digest."""
    made = repair_conversations(conversations)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return made.select(
        F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )


ship_by_value(__name__)
