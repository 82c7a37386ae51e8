"""Queries that run the corpus operators on a directory of tables with default settings."""

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fitledger.llm import (
    cross_polytope,
    decontamination,
    packing,
    perplexity,
    pii,
    sharding,
    simhash,
    toxicity,
    warc,
)
from fitledger.llm.manifest import build_manifest
from fitledger.llm.pii_examples import generate_annotated_examples
from fitledger.llm.prefix_trie import build_trie, hash_terminal_ids
from fitledger.llm.secret_scan import SECRET_PATTERNS, find_secrets
from fitledger.llm.tokenizer import ByteBpe
from fitledger.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3
N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _is_held_out(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_buckets == 2


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, holding out a quarter of the labels."""
    return toxicity.fit_toxicity(
        read(spark, tables, "documents"),
        read(spark, tables, "labels").filter(~_is_held_out(4)),
    )


def pii_model(spark: SparkSession) -> pii.PiiModel:
    return pii.fit_pii_model(generate_annotated_examples(spark))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences using the vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer = ByteBpe(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return packing.pack_examples(docs, tokenizer, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item and its position."""
    return decontamination.find_contamination(
        read(spark, tables, "documents"), read(spark, tables, "benchmark")
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    chunks = pack_documents(read(spark, tables, "documents"))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's probability under a Pitman-Yor model trained on 6/7 of the documents."""
    return perplexity.score_texts(read(spark, tables, "documents"), _is_held_out(7))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pages to WARC archives, then read back and verify the records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read(spark, tables, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of every 50th embedding."""
    embeddings = read(spark, tables, "embeddings")
    return cross_polytope.nearest_neighbors(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def _span_report(detections: DataFrame, kinds: Iterable[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Report all PII spans per document, with counts by kind and a digest for those marked ``certain``."""
    detections = pii.find_pii(read(spark, tables, "documents"), pii_model(spark))
    return _span_report(detections, ("email", "ip", "card", "phone"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Report all secret spans per document, with counts by kind and a digest for those matching a known pattern."""
    return _span_report(
        find_secrets(read(spark, tables, "documents")),
        (pattern.kind for pattern in SECRET_PATTERNS),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard assignment if one more shard is added."""
    content = coalesce("text", lit("")).cast("binary")
    manifest = read(spark, tables, "documents").select(
        "doc_id",
        (length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = sharding.shard_of(
        col("doc_id"), sharding.build_uniform_layout(N_SHARDS + 1)
    )
    return sharding.assign_shards(
        manifest, sharding.build_uniform_layout(N_SHARDS)
    ).withColumn("grown_shard", scaled_out_shard)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    score = toxicity_model(spark, tables).score("text")
    scores = read(spark, tables, "documents").select(
        "doc_id", _is_held_out(4).alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    docs = read(spark, tables, "documents")
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=SIMHASH_SHINGLE_WORDS, radius=SIMHASH_RADIUS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node with a digest of the conversation ids that end at it."""
    trie = build_trie(turns, conversations)
    nodes = trie.nodes.drop("n_ends", "tokens").join(
        hash_terminal_ids(trie.ends).hint("merge"), ["conv_id", "depth"], "left"
    )
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def verification_report(published: DataFrame, received: DataFrame) -> DataFrame:
    """Verify each received document against the published documents' manifest, and include a digest of its proof."""
    siblings = flatten(
        transform("proof", lambda step: concat(step["left"], step["right"]))
    )
    proof_digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    verified = build_manifest(published).verify(received)
    return verified.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
