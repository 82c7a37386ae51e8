"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the table directory. All stages except the
last preserve the input columns, whatever their names. Every stage processes text of any length without truncation,
treats null text as empty, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fitledger.llm import decontamination, pii, queries, simhash, toxicity
from fitledger.llm.frames import saved
from fitledger.session import temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicates are kept or dropped together. Null and empty texts get the lowest
    score, and a long text gets the score of its most toxic passage. Documents at or above the threshold are dropped.
    """
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Null and empty texts are duplicates of each other. Identical rows are kept once, and null ids sort last.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SIMHASH_SHINGLE_WORDS, radius=queries.SIMHASH_RADIUS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Rows that share only an id are
    evaluated independently.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` if the column is present.

    Null text stays null, with a null ``n_chars``. All rows are kept, including duplicates and rows with null ids.
    """
    redacted = pii.redact(docs, queries.pii_model(spark))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk with its token ids and position.

    Null or empty text yields only the end token, and long text is split into chunks. Duplicate rows are each packed,
    ties are broken by the smaller id, and other columns are dropped.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    with temporary_folder(spark, "pipeline") as temp_dir:
        for stage_no, (_, stage) in enumerate(STAGES, 1):
            docs = saved(
                stage(spark, docs, sf_dir), temp_dir if stage_no < len(STAGES) else None
            )
    return docs
