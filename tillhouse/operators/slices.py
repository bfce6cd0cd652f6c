"""Join order lines to multiple large tables while shuffling the lines only once.

A chain of joins on different keys shuffles every line once per join, and again to write it partitioned by month.
Instead, the lines are partitioned into *slices* of consecutive months. Each table is filtered to the join keys that
a slice uses, so only those keys and their matches are shuffled. Lines and matches are then joined in one task per
slice, which can write its months directly. Slices are independent of the join keys, so hot keys do not skew them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillhouse.operators.lookups import split_join_candidates

SLICE = "_slice"
# Target rows per slice: small enough for a task to hold their matches and sort them for writing in memory.
SLICE_ROWS = 500_000
WORD_BITS = 64

# A table and its join keys.
Side = tuple[DataFrame, Sequence[str]]


@dataclass(frozen=True)
class Slices:
    """A partitioning of lines into `count` slices of about `size` rows, by their `month` column and `row_id`."""

    month: str
    offsets: DataFrame
    size: int
    count: int

    @classmethod
    def of(cls, lines: DataFrame, month: str) -> "Slices":
        """Build evenly sized slices from cumulative monthly row counts. `month` names a non-null integer column."""
        spark = lines.sparkSession
        month_ranges = []
        total_rows = 0
        for month_value, row_count in sorted(lines.groupBy(month).count().collect()):
            month_ranges.append(f"({month_value}, {total_rows}L, {row_count}L)")
            total_rows += row_count
        offsets = spark.sql(
            f"VALUES {', '.join(month_ranges) or '(0, 0L, 1L)'} AS spans(_slice_month, _offset, _rows)"
        )
        num_slices = max(
            math.ceil(total_rows / SLICE_ROWS),
            min(spark.sparkContext.defaultParallelism, len(month_ranges)),
            1,
        )
        return cls(month, offsets, total_rows // num_slices + 1, num_slices)

    def join(
        self,
        lines: DataFrame,
        sides: Sequence[Side],
        how: str,
        among: DataFrame | None = None,
        rare: str | None = None,
    ) -> DataFrame:
        """Join `lines` to each side with an `inner` or `left` join. Each output partition is one slice.

        The lines are rescanned for each side's join keys. Pass a superset of them as `among` to scan that
        instead, which avoids reading filter columns. `rare` names a join key with a low match rate;
        values that cannot match are pruned with a Bloom filter before the lookup.
        """
        joined = self._assign(lines).repartitionById(self.count, SLICE)
        key_source = self._assign(lines if among is None else among)
        for table, keys in sides:
            candidates = (
                split_join_candidates(key_source, table, rare)[0]
                if rare in keys
                else key_source
            )
            matches = _replicate_to_slices(candidates, table, keys).repartitionById(
                self.count, SLICE
            )
            joined = joined.join(matches.hint("shuffle_hash"), [*keys, SLICE], how)
        return joined.drop(SLICE)

    def _assign(self, lines: DataFrame) -> DataFrame:
        """Add each line's slice ID. Consecutive row IDs, which tend to share join keys, are co-located."""
        position = col("_offset") + pmod(xxhash64(shiftright("row_id", 6)), "_rows")
        with_offsets = lines.join(
            broadcast(self.offsets), col(self.month) == col("_slice_month"), "left"
        )
        return with_offsets.select(
            *lines.columns,
            coalesce((position / self.size).cast("int"), lit(0)).alias(SLICE),
        )


def _replicate_to_slices(
    lines: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row of `table` to every slice that uses its key. A bitmap of slices keeps the shuffle small."""
    word_index = expr(f"int({SLICE} div {WORD_BITS})").alias("_word")
    slice_bitmap = expr(f"bit_or(shiftleft(1L, {SLICE} % {WORD_BITS}))").alias(
        "_asking"
    )
    return (
        table.join(lines.groupBy(*keys, word_index).agg(slice_bitmap), list(keys))
        .withColumn("_place", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter("getbit(_asking, _place) = 1")
        .select(*table.columns, (col("_word") * WORD_BITS + col("_place")).alias(SLICE))
    )
