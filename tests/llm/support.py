"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.words import ALPHANUMERIC

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "document",
    "right_doc_id",
    "n_words",
    "kept",
    "host",
    "salt",
    "count",
    "weight",
    "fingerprint",
    "component_id",
    "shard",
    "size",
    "words",
    "task",
    "score",
    "bytes",
    "site",
    "payload",
    "digest",
    "odd.name",
)

_SYLLABLES = "ka lo mi ne su ta ri vo pe du".split()


def generate_text(seed: object, num_words: int, suffix: str = "") -> str:
    """Generate text with Zipf-like word frequencies. A word `suffix` simulates another language."""
    rng = random.Random(repr(seed))
    ranks = (int(2000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(_SYLLABLES[int(digit)] for digit in str(rank)) + suffix
        for rank in ranks
    )


def edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column, empty and very long texts, unusual characters, and duplicate
    rows and IDs.
    """
    duplicate_row = (9005, generate_text("repeated", 80), "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", None, "web"),
        (9002, " \t\r\n\x0b ", "en", None),
        (9003, "ÉCOLE \u212a İ a\u00a0b \x00 😀 x\x1cy <|endoftext|>", "fr", "web"),
        (9004, generate_text("long", 250_000), "en", "web"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 70), "en", "web"),
        (None, generate_text("no id", 60), "en", "web"),
        (None, None, None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple | str]) -> DataFrame:
    """Build a documents DataFrame with conflicting columns. String rows use their index as ID."""
    records = [
        row if type(row) is tuple else (i, row, "en", "web")
        for i, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_words(text: str | None) -> list[str]:
    """Tokenize text the same way as licence scanning and decontamination."""
    return re.findall(ALPHANUMERIC, ascii_lower(text))


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows, or selected columns, as a multiset for order-independent comparison."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.select(*columns).collect() if columns else rows)
    )
