"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import create_local_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key value row first start end high low text_hash body words lines fingerprint root group position n_rows "
    "pages covered entity form level term s i x strength bucket item seeds _found _slice a.b it`s"
).split()


def generate_text(seed: int, n_words: int = 120, words_per_line: int = 30) -> str:
    """Generate sentences and lines of random pseudo-words. Texts from different seeds share no word sequences."""
    rng, words = Random(seed), []
    for index in range(n_words):
        word = "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiouéü")
            for _ in range(rng.randint(1, 4))
        )
        separator = (
            ".\n"
            if (index + 1) % words_per_line == 0
            else ". " if index % 10 == 9 else " "
        )
        words.append((word.capitalize() if index % 10 == 0 else word) + separator)
    return "".join(words).strip()


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame of documents from texts or (id, text) pairs."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_df(spark, pairs, "doc_id BIGINT, text STRING").repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add the conflicting columns and the ``output_columns`` an operator overwrites, each set to its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def collect_and_check_columns(df: DataFrame) -> list:
    """Collect ``df``, asserting that column names are unique and the conflicting columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \n\t\r\n"),
    (None, generate_text(901)),
    (None, None),
    (-2, generate_text(902)),
    (-2, generate_text(902)),
    (-2, generate_text(903)),
    (-1, generate_text(904, 30_000)),
    (2**62, "\U0001f600 \x00 İ ß   end"),
]
