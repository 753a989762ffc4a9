"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from placewise.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label row digest id cell rank line hash size shard slot ids start word count table "
    "document runs root first vector tags training pool"
).split()

_SYLLABLES = "ba ke li mo nu pa re si to vu wé zö".split()


def generate_text(seed, num_words: int, per_line: int = 1_000_000) -> str:
    """Generate ``num_words`` words of one to three syllables, deterministically from ``seed``."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    lines = (words[start : start + per_line] for start in range(0, num_words, per_line))
    return "\n".join(map(" ".join, lines))


LONG_DOCUMENT_ID = 907
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n "),
    (None, "a text without an id"),
    (None, None),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (905, "one id"),
    (905, "with two texts"),
    (906, "Ünïcode İ 世界 🙂 it's\x00here\r\n"),
    (LONG_DOCUMENT_ID, generate_text("long", 60_000, per_line=12)),
    (-(1 << 63), "the lowest id"),
]


def add_conflicting_columns(df):
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (id, text) pairs, with conflicting columns."""
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def create_embeddings_df(spark, rows, element_type="double"):
    """Create a multi-partition DataFrame from (id, vector) pairs, with conflicting columns."""
    schema = f"vec_id long, embedding array<{element_type}>"
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))
