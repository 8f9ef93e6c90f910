"""Jobs that run the corpus operators on a directory of tables and return a compact summary of the output."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.llm.licenses import scan_licenses
from tamiz.llm.mixing import MixTarget, mix_sources
from tamiz.llm.near_duplicates import ChosenPathConfig, find_near_duplicates
from tamiz.llm.neighbours import NNDescentConfig, find_near_duplicate_vectors
from tamiz.llm.packing import tokenize_and_split, pack_pieces
from tamiz.llm.phrases import remove_repeated_phrases
from tamiz.llm.quality import apply_quality_rules
from tamiz.llm.secrets import LEARNED_KIND, RULES, find_secrets, learn_formats
from tamiz.llm.suffixes import remove_repeated_bytes
from tamiz.llm.toxicity import ToxicityModel, estimate_prior_lower_bound, train_toxicity

# Hold out the labels of 20% of the documents to evaluate the toxicity model.
_IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"
_REMOVED_LENGTH = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables: `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with near-uniform source weights and at most four epochs per source."""
    return mix_sources(
        read_table(spark, data_dir), MixTarget(budget=1.0, entropy=0.99, max_epochs=4.0)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their 4-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir), ChosenPathConfig(shingle_words=4, threshold_pct=80)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and the spans of all its license matches."""
    return scan_licenses(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "coalesce(get(matches, 0).coverage, 0D) AS coverage",
        "bigint(size(matches)) AS n_matches",
        f"{_format_spans('matches', 'license')} AS spans",
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word phrases that occur in an earlier document; return counts and a hash of the remaining text."""
    deduped = remove_repeated_phrases(read_table(spark, data_dir), words=13)
    return deduped.selectExpr(
        "doc_id",
        "n_words",
        f"{_REMOVED_LENGTH} AS n_removed",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings; return counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir), length=100).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_REMOVED_LENGTH} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, using the detection rules and formats learned from their matches."""
    docs = read_table(spark, data_dir)
    rule_matches = f"filter(secrets, span -> span.kind != '{LEARNED_KIND}')"
    return find_secrets(docs, learn_formats(docs), whole_matches=True).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
        ),
        f"sha2({_format_spans(rule_matches, 'kind')}, 256) AS base_sha256",
        f"{_format_spans('secrets', 'kind')} AS spans",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"),
        "label",
        NNDescentConfig(threshold=0.93),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive or mostly boilerplate from their source."""
    results = apply_quality_rules(read_table(spark, data_dir), host="source")
    return results.selectExpr(
        "* EXCEPT (removed_lines, clean_text)",
        "bigint(size(removed_lines)) AS n_removed_lines",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2,048-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir))


def build_packing_manifest(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Return the sequence assignment of each document piece, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenize_and_split(docs, capacity=capacity).selectExpr(
            "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
        ),
        capacity,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir)
    score = fit_toxicity_model(docs, read_table(spark, data_dir, "labels")).score()
    scored = docs.filter("doc_id IS NOT NULL").select("doc_id", score.alias("score"))
    return scored.selectExpr(
        "doc_id",
        f"{_IS_HOLDOUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with the documents labeled toxic as positives. Non-toxic labels are used only to estimate the class prior."""
    train_labels = labels.filter(f"NOT ({_IS_HOLDOUT}) AND toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    prior = estimate_prior_lower_bound(
        *train_labels.selectExpr("count_if(toxic = 1)", "count(1)").first()
    )
    return train_toxicity(docs, train_labels.filter("toxic = 1"), prior)


def _format_spans(spans: str, label_field: str) -> str:
    return f"array_join(transform({spans}, span -> concat_ws(':', span.{label_field}, span.start, span.end)), ',')"
