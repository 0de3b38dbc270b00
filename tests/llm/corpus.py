"""Small test corpora. All text, including insults and low-quality samples, is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adclick.functions.literals import create_literal_df

SYLLABLES = {
    "aa": "ka ri to mu ne sha lo vi an ek".split(),
    "bb": "sch ung ei ber keit zu ver au ich ö".split(),
    "cc": "да ни ко ль ст ра ве мо жу пе".split(),
}
# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "key row root fingerprint size position label weight place id a.b".split()
)


def prose(draw: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + draw.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def junk(draw: random.Random, n_words: int) -> str:
    """Generate low-quality text: symbol-heavy, all caps or a single repeated word."""
    words = prose(draw, n_words).split()
    variants = (
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * n_words),
    )
    return draw.choice(variants)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of doc_id, text, any `extra_ddl` columns and the clashing columns."""
    return with_clashing_columns(
        create_literal_df(spark, rows, f"doc_id BIGINT, text STRING{extra_ddl}")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CLASHING_NAMES`."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of doc_id and label."""
    return create_literal_df(spark, rows, "doc_id BIGINT, label INT")
