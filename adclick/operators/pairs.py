"""Filter a log to its most frequent (ad, query) pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, when

from adclick.operators.joins import JoinSide, attach, store_side
from adclick.operators.ordering import top_n, rank_in_groups
from adclick.schema import PAIR_KEY

# Default number of most frequent pairs to keep for training.
TOP_PAIRS = 25_000

# Up to this many pairs take only a few megabytes, so a single task can rank them.
_SHORT_LIST = 100_000


def count_pairs(log: DataFrame) -> DataFrame:
    """Count the log rows (not impressions) for each pair, as pair_rows."""
    return log.groupBy(*PAIR_KEY).agg(expr("count(*) AS pair_rows"))


def rank_pairs(
    counts: DataFrame, n: int = TOP_PAIRS, count_column: str = "pair_rows"
) -> DataFrame:
    """Return the top `n` pairs by count, with pair_rank starting at 1.

    Ties are broken by ascending ad_id, then query_id, nulls first, so the result is deterministic.
    """
    order = [desc(count_column), *PAIR_KEY]
    if n <= _SHORT_LIST:
        return top_n(counts, order, n, "pair_rank")
    candidates = _filter_top_n_candidates(counts, n, count_column).withColumn(
        "list", lit("pairs")
    )
    ranked, _ = rank_in_groups(candidates, "list", order, "place")
    return ranked.filter(f"place < {n}").selectExpr(
        *counts.columns, "int(place + 1) AS pair_rank"
    )


def get_top_pairs(log: DataFrame, n: int = TOP_PAIRS) -> JoinSide:
    """Return the log's `n` most frequent pairs and their pair_rows as a materialized join side."""
    return store_side(
        rank_pairs(count_pairs(log), n).drop("pair_rank"), PAIR_KEY, "top-pairs"
    )


def filter_by_pairs(log: DataFrame, pairs: JoinSide) -> DataFrame:
    """Keep the log rows that match `pairs`, adding its non-key columns."""
    return attach(log, [pairs], "inner")


def compare_top_pairs(counts: DataFrame, n: int = TOP_PAIRS) -> DataFrame:
    """Compare old_rows with new_rows to find pairs that entered, left or stayed in the top `n`."""
    old_top = rank_pairs(counts.filter("old_rows > 0"), n, "old_rows")
    new_top = rank_pairs(counts, n, "new_rows")
    combined = old_top.withColumnRenamed("pair_rank", "old_rank").unionByName(
        new_top.withColumnRenamed("pair_rank", "new_rank"), allowMissingColumns=True
    )
    movement = (
        when(isnull("old_rank"), "entered")
        .when(isnull("new_rank"), "left")
        .otherwise("stayed")
    )
    return (
        combined.groupBy(*PAIR_KEY, "old_rows", "new_rows")
        .agg(F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
        .withColumn("movement", movement)
    )


def _filter_top_n_candidates(counts: DataFrame, n: int, count_column: str) -> DataFrame:
    """Keep the pairs at least as frequent as the n-th, to avoid sorting the long tail.

    N log rows produce fewer than sqrt(2N) distinct counts, so the histogram is small.
    """
    higher_counts_window = Window.orderBy(desc(count_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = (
        counts.groupBy(count_column)
        .count()
        .withColumn("n_ahead", F.sum("count").over(higher_counts_window))
    )
    cutoff = histogram.filter(f"coalesce(n_ahead, 0) < {n}").select(F.min(count_column))
    return counts.filter(col(count_column) >= cutoff.scalar())
