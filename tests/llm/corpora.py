"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_NAMES = (
    *(
        "key",
        "row",
        "place",
        "count",
        "node",
        "content",
        "words",
        "size",
        "copy",
        "spans",
    ),
    *(
        "tokens",
        "digest",
        "locator",
        "kept",
        "score",
        "label",
        "host",
        "payload",
        "_metadata",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "ΟΔΥΣΣΕΥΣ İstanbul STRASSE ẞ café cafe\u0301 K\u212a",
    "日本語のテキスト 🎵👩\u200d👩\u200d👧 ٣٤٥ ½",
    "nul\x00byte \x1c\x1f no\u00a0break wide\u3000space next\u0085line",
    "!!! ??? 12345",
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words whose 5-grams are very unlikely to occur elsewhere."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, padding short rows with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a :func:`table` and convert it to a DataFrame."""
    return spark.createDataFrame(table(name, rows))


def write_corpus_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns with conflicting names, and a map column, which cannot be hashed or compared."""
    extra_columns = {name: lit(f"my {name}") for name in CONFLICTING_NAMES}
    return rows.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})
