"""Lookup joins that enrich rows with per-key attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, min_by, struct

from tillhouse.functions.measures import all_of
from tillhouse.session import get_broadcast_threshold
from tillhouse.sources.scratch import materialize

# Maximum number of 64-bit words in the Bloom filter that `split_by_bloom_filter` broadcasts.
SIEVE_WORDS = 2**20


def skew_safe_join(
    df: DataFrame, aggregated: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a DataFrame just aggregated by `keys`, preserving skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A side
    already partitioned by its own aggregation does not, so a hot key would stay in a single
    task. Rebalancing that (smaller) side restores the split. It also lets Spark measure the side
    after aggregation and broadcast it if it is small enough.
    """
    return df.join(
        aggregated.hint("rebalance"),
        [keys] if isinstance(keys, str) else list(keys),
        how,
    )


def skew_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys`, preserving skew join optimization when the result is grouped by the join key.

    By default Spark does not split a skewed join when the next operator could reuse its partitioning.
    Rebalancing the few matching rows prevents that reuse, which allows the split.
    """
    return df.join(keys, keys.columns, "left_semi").hint("rebalance")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, key_count: int, per_word: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys` and rows whose key definitely is not.

    The Bloom filter's size is capped. Exceeding its capacity only adds false positives to the first result.
    Fewer keys `per_word` make the filter larger, up to the cap, and lower the false positive rate.
    """
    word_index = expr(
        f"pmod(shiftright(xxhash64(`{key}`), 18), {min(key_count // per_word + 1, SIEVE_WORDS)})"
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({mask_sql}) AS _bits")
        ),
        "sieve",
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = expr(f"(({mask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return joined.filter(might_contain).select(*df.columns), joined.filter(
        ~might_contain
    ).select(*df.columns)


def split_join_candidates(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into join candidates for the materialized `keys` and non-matching rows that can skip the shuffle.

    The second result is empty if broadcast joins are disabled, since `split_by_bloom_filter` requires one.
    """
    if get_broadcast_threshold(df.sparkSession) < 0:
        return df, df.limit(0)
    # Cast to the same type, because equal numbers of different types hash differently.
    return split_by_bloom_filter(
        df, keys.select(col(key).cast(df.schema[key].dataType)), key, keys.count()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Partial aggregation deduplicates each partition before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("first")
    )
    return first_rows.select(*keys, "first.*").select(*df.columns)


def lookup_first_match(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the columns of each row's first match in `table`, like a spreadsheet lookup.

    No rows are dropped or duplicated. Rows with no match or a null join key get nulls.
    """
    return skew_safe_join(df, first_per_key(table, keys, order_by), keys)


def with_total_count(df: DataFrame, name: str = "total_rows") -> DataFrame:
    """Prepend a column with the total row count, avoiding the shuffle that a window function would require."""
    return df.select(df.select(count("*")).scalar().alias(name), "*")
