"""Synthetic corpus builders and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Documents = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "naïve café über 日本語 🙂 ",
    "a\x00b \x1c c",
    "x" * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block centre component_id count end family feature host kept length line load lot node offset origin "
    "rank repeats row score secrets sequence_id shard size sketch start total version wanted weight words"
).split()


def make_documents(
    spark: SparkSession, rows: Documents, sources: list[str | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions and extra columns that collide with internal names."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "source": pa.array(sources or ["web"] * len(rows), pa.string()),
        }
    )
    return (
        spark.createDataFrame(table)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic synthetic text of `num_words` words."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "né", "pu", "ro", "si", "tu", "vo", "zy")[int(digit)]
        for digit in str(word_id)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with out-of-vocabulary words."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{seed}at{index}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def reference_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
