"""Small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortkit.runtime import local_table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key row range rank place content position kept keep_id group_size leaf slice template dropped words values
    start size window guess node digest first count signature host path rule verdict address part pair a.b
""".split()


def make_random_text(n_words: int, seed: object) -> str:
    """Generate random lowercase words that rarely overlap between seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, docs, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return local_table(spark, list(docs), "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    duplicate_row = (7, make_random_text(30, "repeated"))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "?! 🙂"),
        (5, make_random_text(60_000, "long")),
        (6, "x" * 200_000),
        duplicate_row,
        duplicate_row,
        (8, make_random_text(30, "one text")),
        (8, make_random_text(30, "another text")),
        (None, duplicate_row[1]),
        (None, make_random_text(30, "no id")),
        (None, None),
        (-9, "nul \0 and İ and ß and 𝔘"),
    ]


def nulls_last_key(doc_id):
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0
