"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages but the last preserve their input columns, including extra ones. Null text is treated as
empty, rows with a null id are dropped during deduplication, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.jobs import build_packing_manifest, read_table, fit_toxicity_model
from tamiz.llm.mixing import MixTarget, sample_mixed_documents
from tamiz.llm.near_duplicates import ChosenPathConfig, drop_near_duplicates
from tamiz.llm.secrets import learn_formats, redact_secrets
from tamiz.llm.toxicity import drop_toxic
from tamiz.sources.tables import write_parquet
from tamiz.sources.workspace import ScratchScope, resolve_output_folder

# The corpus has just been deduplicated, so mixing downsamples the large sources and never upsamples.
MIXTURE = MixTarget(budget=0.8, entropy=1.0, max_epochs=1.0)


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.5, using a model trained on `docs` and the `labels` table."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(
        docs, ChosenPathConfig(shingle_words=5, threshold_pct=80)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute `n_chars` if the column is present."""
    redacted = redact_secrets(docs, learn_formats(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words, balanced across sources as far as their sizes allow; drop documents with no words."""
    return sample_mixed_documents(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces into 2,048-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table; each stage writes a Parquet table that the next one reads."""
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        with ScratchScope(spark):
            docs = write_parquet(
                stage(spark, docs, sf_dir), f"{output_root}/{stage_number}-{name}"
            )
    return docs
