"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "It's 12,5 km, i.e. far.  Too far…\r\n\r\n  Isn't it? ",
    "x<|endoftext|> y.<|endoftext|><|startoftext|>\n",
    "ΟΔΟΣ. Café ́ a  b　 c  \nd \x1c e\x00 İ,",
    "ไม่มีช่องว่างเลย日本語👍" * 40,
    "a" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "_row",
    "fields",
    "score",
    "rejected",
    "words",
    "key",
    "id",
    "size",
    "draw",
    "run",
    "a.b",
)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a two-partition DataFrame of the texts, with sequential ids from 0 unless `ids` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' own, all set to the literal `mine`."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve da"
) -> str:
    """Generate a text of `n_words` random words built from the given syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )
