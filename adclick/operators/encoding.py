"""Frequency-ranked vocabularies and one-hot encoding.

Indexing matches MLlib's StringIndexer, OneHotEncoder and VectorAssembler, which hold every
category in a single process. Here a vocabulary is a table and encoding is a join, so it scales
to billions of users and queries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    sort_array,
    try_element_at,
    when,
)

from adclick.functions.literals import collection_literal
from adclick.functions.vectors import one_hot_vector, nonzero_indices, vector_length
from adclick.operators.joins import (
    JoinSide,
    attach,
    measure_join_sides,
    measure_sizes_by_group,
)
from adclick.operators.ordering import rank_in_groups
from adclick.operators.stacking import unpivot_ids
from adclick.schema import FEATURE_BLOCKS
from adclick.sources import folders

_TABLE_SCHEMA = "column_name STRING, category STRING, n_rows BIGINT, category_index BIGINT, slot BIGINT"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from categorical column values to feature vector slots.

    `table` has one row per (column_name, category). category_index is the zero-based rank within
    a column by descending n_rows, with ties broken in code point order. A feature column with k
    categories is assigned k - 1 slots in `blocks`. Its last-ranked category, nulls and unseen
    values encode as all zeros. Each entry in `extensions` holds blocks for categories added later.
    """

    table: DataFrame
    blocks: Mapping[str, range]
    extensions: Sequence[Mapping[str, range]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURE_BLOCKS,
        also_rank: Sequence[str] = (),
        stored: bool = False,
    ) -> "Vocabulary":
        """Rank the categories of all columns at once. Only `features` get blocks, in order.

        Set `stored` if `df` is read directly from Parquet (see `plan_scan_groups`).
        """
        ranked, sizes = _rank_categories(
            _count_categories(df, [*features, *also_rank], stored)
        )
        blocks = _allocate_ranges(
            {name: max(sizes.get(name, 0) - 1, 0) for name in features}
        )
        return cls(_with_slot(ranked, blocks), blocks)

    def extended(self, df: DataFrame) -> "Vocabulary":
        """Return a vocabulary with slots appended for the unseen categories in `df`.

        Existing slots are unchanged. New categories are counted and ranked separately.
        """
        counts = _count_categories(df, list(self.blocks))
        ranked, sizes = _rank_categories(
            counts.join(self.table, ["column_name", "category"], "left_anti")
        )
        blocks = _allocate_ranges(
            {name: sizes.get(name, 0) for name in self.blocks}, self.n_slots
        )
        table = self.table.unionByName(_with_slot(ranked, blocks))
        return Vocabulary(table, self.blocks, (*self.extensions, blocks))

    @property
    def layout(self) -> list[tuple[str, range]]:
        """All (column, block) pairs, in slot order."""
        return [
            entry
            for blocks in (self.blocks, *self.extensions)
            for entry in blocks.items()
        ]

    @property
    def n_slots(self) -> int:
        """The length of a feature vector."""
        return sum(len(block) for _, block in self.layout)

    @property
    def slot_columns(self) -> list[str]:
        """The columns that `with_slots` adds, in block order."""
        return [f"{name}_slot" for name in self.blocks]

    def with_indexes(
        self, df: DataFrame, columns: Sequence[str], counted: bool = False
    ) -> DataFrame:
        """Add `<column>_index`, the value's category index, or null if it has none.

        Set `counted` if the vocabulary was fitted on `df`, so its counts identify the hot keys.
        """
        return attach(
            df, self._sides(columns, "category_index", "index"), counted=counted
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add `<column>_slot`, the active slot in that column's block, or null."""
        return attach(df, self._sides(list(self.blocks), "slot", "slot"))

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add `features`, a sparse MLlib vector spanning all blocks."""
        return self.with_slots(df).select(*df.columns, self.vector())

    def vector(self) -> Column:
        """Return an expression that builds `features` from the slot columns."""
        slots = sort_array(array_compact(array(*self.slot_columns)))
        return one_hot_vector(slots, self.n_slots).alias("features")

    def with_block_vectors(self, df: DataFrame) -> DataFrame:
        """Add `<column>_onehot`, a separate sparse MLlib vector for each block."""
        vectors = [
            one_hot_vector(
                expr(f"array_compact(array({name}_slot - {block.start}))"), len(block)
            ).alias(f"{name}_onehot")
            for name, block in self.blocks.items()
        ]
        return self.with_slots(df).select(*df.columns, *vectors)

    def describe_features(self, df: DataFrame) -> DataFrame:
        """Replace `features` with its length (n_slots) and each feature column's active slot."""
        passthrough_columns = [name for name in df.columns if name != "features"]
        unpacked = df.withColumns(
            {
                "n_slots": vector_length("features").cast("bigint"),
                "slots": nonzero_indices("features"),
            }
        )

        def build_slot_sql(column: str) -> str:
            blocks = (block for name, block in self.layout if name == column)
            predicate = " OR ".join(
                f"s >= {block.start} AND s < {block.stop}" for block in blocks
            )
            return f"bigint(get(filter(slots, s -> {predicate}), 0)) AS {column}_slot"

        return unpacked.selectExpr(
            *passthrough_columns, "n_slots", *map(build_slot_sql, self.blocks)
        )

    def with_categories(self, df: DataFrame) -> DataFrame:
        """Decode the slot columns, adding their original category values."""

        def build_reverse_lookup(column: str) -> tuple[DataFrame, list[str]]:
            column_vocab = self.table.filter(
                f"column_name = '{column}' AND slot IS NOT NULL"
            )
            return column_vocab.select("slot", "category").toDF(
                f"{column}_slot", column
            ), [f"{column}_slot"]

        return attach(
            df,
            measure_join_sides(
                [build_reverse_lookup(column) for column in self.blocks]
            ),
        )

    def save(self, folder: str) -> None:
        """Write the vocabulary to a new folder."""
        self.table.write.parquet(f"{folder}/categories")
        for extension_index, blocks in enumerate((self.blocks, *self.extensions)):
            widths = {name: len(block) for name, block in blocks.items()}
            folders.write_json(
                self.table.sparkSession, _widths_file(folder, extension_index), widths
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        """Load a vocabulary written by `save`."""
        table = spark.read.schema(_TABLE_SCHEMA).parquet(f"{folder}/categories")
        loaded = cls(
            table, _allocate_ranges(folders.read_json(spark, _widths_file(folder, 0)))
        )
        while folders.exists(
            spark, path := _widths_file(folder, len(loaded.extensions) + 1)
        ):
            blocks = _allocate_ranges(folders.read_json(spark, path), loaded.n_slots)
            loaded = replace(loaded, extensions=(*loaded.extensions, blocks))
        return loaded

    def _sides(
        self, columns: Sequence[str], value_column: str, suffix: str
    ) -> list[JoinSide]:
        def select_lookup(name: str, value_expr: str) -> DataFrame:
            column_vocab = self.table.filter(f"column_name = '{name}'")
            return column_vocab.selectExpr(f"category AS {name}", value_expr)

        def build_side(name: str) -> JoinSide:
            lookup = select_lookup(name, f"{value_column} AS {name}_{suffix}")
            return JoinSide(
                lookup,
                (name,),
                n_bytes[name],
                unique=True,
                counts=select_lookup(name, "n_rows"),
            )

        n_bytes = measure_sizes_by_group(
            self.table.select("column_name", "category", value_column), "column_name"
        )
        return [build_side(name) for name in columns]


def _count_categories(
    df: DataFrame, columns: Sequence[str], stored: bool = False
) -> DataFrame:
    values = unpivot_ids(df, [], columns, stored).toDF("column_name", "category")
    non_null = values.filter("category IS NOT NULL")
    return non_null.groupBy("column_name", "category").agg(expr("count(*) AS n_rows"))


def _rank_categories(counts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return rank_in_groups(
        counts, "column_name", [desc("n_rows"), "category"], "category_index"
    )


def _with_slot(ranked: DataFrame, blocks: Mapping[str, range]) -> DataFrame:
    bounds = {name: [block.start, block.stop] for name, block in blocks.items()}
    block = try_element_at(
        collection_literal(bounds, "MAP<STRING, ARRAY<BIGINT>>"), "column_name"
    )
    slot = block[0] + col("category_index")
    return ranked.withColumn("slot", when(slot < block[1], slot))


def _widths_file(folder: str, extension_index: int) -> str:
    return f"{folder}/block_widths{extension_index or ''}.json"


def _allocate_ranges(widths: Mapping[str, int], start: int = 0) -> dict[str, range]:
    """Allocate consecutive ranges of the given widths, beginning at `start`."""
    stops = (start + total for total in accumulate(widths.values()))
    return {
        name: range(stop - width, stop)
        for (name, width), stop in zip(widths.items(), stops, strict=True)
    }
