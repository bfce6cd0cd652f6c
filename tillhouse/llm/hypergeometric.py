"""Drawing without replacement, and dealing quotas out among shards by it, in built-in expressions alone.

All randomness comes from hashes, so a rerun or a task that is run again draws the same.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# Outcomes farther than this many standard deviations from the mode are less likely than a double can tell.
MAX_STANDARD_DEVIATIONS = 10
LEVELS_PER_STEP = 8
SOURCES_PER_GROUP = 256


def hash_uniform(*keys: Column | str) -> Column:
    """A number from 0 up to 1 that depends on `keys` alone."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2**53


def sample_hypergeometric(
    total: Column, marked: Column, draws: Column, chance: Column
) -> Column:
    """How many of `marked` items among `total` are in `draws` draws, for a uniform number `chance`.

    The distribution function is inverted. Probabilities follow from one another by a simple ratio, so one
    pass adds them up without any factorial, and a second finds where the sum passes `chance`.
    """
    size, good, taken = (value.cast("double") for value in (total, marked, draws))
    mode = floor((good + 1) * (taken + 1) / (size + 2))
    variance = (
        good
        * taken
        * (size - good)
        * (size - taken)
        / greatest(size * size * (size - 1), lit(1.0))
    )
    reach = ceil(MAX_STANDARD_DEVIATIONS * (sqrt(variance) + 1))
    low = greatest(mode - reach, draws + marked - total, lit(0))
    outcomes = sequence(low, least(mode + reach, marked, draws))

    def walk(limit: Column) -> Column:
        def step(state: Column, outcome: Column) -> Column:
            ratio = (
                (good - outcome)
                * (taken - outcome)
                / ((outcome + 1) * (size - good - taken + outcome + 1))
            )
            passed = state.mass + state.weight
            return _cdf_state(
                state.weight * ratio,
                passed,
                state.below + (passed <= limit).cast("long"),
            )

        return aggregate(
            outcomes, _cdf_state(lit(1.0), lit(0.0), lit(0).cast("long")), step
        )

    # The outer `transform` names the total mass, which would otherwise be summed again at every step.
    return (
        low
        + transform(array(walk(lit(0.0)).mass), lambda mass: walk(chance * mass).below)[
            0
        ]
    )


def _cdf_state(weight: Column, mass: Column, below: Column) -> Column:
    return struct(weight.alias("weight"), mass.alias("mass"), below.alias("below"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each `source_no`'s `quota` of draws out among `shards` shards whose sizes differ by one at most.

    Returns `shard`, `source_no`, and the `count` of draws from the number `first` on; each draw of a source
    is in exactly one row. The counts are distributed as if all draws had been shuffled and cut into shards,
    but no draw is touched: each node of a binary tree over the shards passes a multivariate hypergeometric
    sample of its counts to its left half and the rest to its right. A node holds one entry per source.
    """
    entry = struct(
        "source_no", lit(0).cast("long").alias("first"), col("quota").alias("count")
    )
    nodes = quotas.filter("quota > 0").agg(
        sort_array(collect_list(entry)).alias("entries"), F.sum("quota").alias("total")
    )
    nodes = nodes.withColumns(
        {"low": lit(0).cast("long"), "high": lit(shards).cast("long")}
    )
    sampled, halves = _build_split_expressions(shards, seed)
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_STEP == 0:
            nodes = nodes.repartition(2**level)
        nodes = nodes.select("*", explode(array(sampled)).alias("left"))
        nodes = nodes.select("total", inline(halves)).filter(F.size("entries") > 0)
    return nodes.select(col("low").alias("shard"), inline("entries"))


def _build_split_expressions(shards: int, seed: int) -> tuple[Column, Column]:
    """The counts that a node passes to its left half, and its two halves once those counts are the column `left`."""

    def capacity_before(shard: Column) -> Column:
        return shard * expr(f"total DIV {shards}") + least(shard, col("total") % shards)

    low = col("low")
    high = col("high")
    middle = expr("(low + high + 1) DIV 2")
    entries = col("entries")

    def half(start: Column, stop: Column, share) -> Column:
        shares = F.filter(
            zip_with(entries, col("left"), share), lambda entry: entry["count"] > 0
        )
        return struct(shares.alias("entries"), start.alias("low"), stop.alias("high"))

    def rest(entry: Column, taken: Column) -> Column:
        return entry.withField("first", entry["first"] + taken).withField(
            "count", entry["count"] - taken
        )

    left = half(low, middle, lambda entry, taken: entry.withField("count", taken))
    right = half(middle, high, rest)
    sampled = _sample_in_groups(
        entries, capacity_before(middle) - capacity_before(low), lit(seed), low, high
    )
    return sampled, array(left, right)


def _sample_in_groups(entries: Column, wanted: Column, *keys: Column) -> Column:
    """`_sample` among the totals of groups of entries, and then within each group, which has the same distribution.

    Appending to an array copies it, so one pass over all entries would cost the square of their number.
    """
    starts = sequence(lit(1), greatest(F.size(entries), lit(1)), lit(SOURCES_PER_GROUP))
    groups = transform(
        starts, lambda start: F.slice(entries, start, SOURCES_PER_GROUP)["count"]
    )
    shares = _sample_counts(transform(groups, _array_sum), wanted, *keys, lit(0))
    dealt = arrays_zip(groups, shares, starts).cast(
        "array<struct<counts: array<long>, share: long, start: int>>"
    )
    return flatten(
        transform(
            dealt,
            lambda group: _sample_counts(group.counts, group.share, *keys, group.start),
        )
    )


def _sample_counts(counts: Column, wanted: Column, *keys: Column) -> Column:
    """How many of each of the `counts` are among `wanted` draws, for random numbers that depend on `keys` alone."""

    def draw(state: Column, count: Column) -> Column:
        sample = array(
            sample_hypergeometric(
                state.held, count, state.wanted, hash_uniform(*keys, F.size(state.left))
            )
        )
        held_after = state.held - count
        return transform(
            sample,
            lambda n: _sampling_state(
                held_after, state.wanted - n, array_append(state.left, n)
            ),
        )[0]

    return aggregate(
        counts,
        _sampling_state(_array_sum(counts), wanted, array().cast("array<long>")),
        draw,
    ).left


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda so_far, count: so_far + count)


def _sampling_state(held: Column, wanted: Column, left: Column) -> Column:
    return struct(held.alias("held"), wanted.alias("wanted"), left.alias("left"))
