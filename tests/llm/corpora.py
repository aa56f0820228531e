"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql.functions import lit

from pedalcast.llm.words import WORD_PATTERN
from pedalcast.runtime import create_local_dataframe

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "key",
    "row",
    "size",
    "block",
    "range",
    "seed",
    "node",
    "label",
    "id",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate random words. Different seeds are unlikely to produce the same sequence."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdklmnrst", k=5)) for _ in range(n_words))


def replace_words(text, positions, prefix="zz"):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"{prefix}{n}" if n in positions else word
        for n, word in enumerate(text.split())
    )


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def documents(spark, rows, schema="doc_id bigint, text string"):
    return create_local_dataframe(spark, rows, schema)


def with_clashing_columns(df, *extra_names):
    return df.withColumns(
        {name: lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )


def to_sorted_tuples(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def has_python_operator(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
