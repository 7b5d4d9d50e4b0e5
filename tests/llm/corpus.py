"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
PAGES_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
SYLLABLES = "ta ri mo ne lu ka si vo de pan tor el is un".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words=60, syllables=SYLLABLES):
    """Generate text from random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text, positions, replacement):
    """Replace the words at the given positions with ``replacement``."""
    return " ".join(
        replacement if i in positions else original
        for i, original in enumerate(text.split())
    )


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame with at most two partitions, padding short rows with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def with_clashing_columns(df, *names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in names])
