"""Streaming join of returns to their order lines, regardless of arrival order.

Both sides must be retained indefinitely. They are stored in target tables that each batch appends to and scans in
bulk, because a state store would need several reads and writes per line.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookups import skew_safe_semi_join
from tillhouse.sources.inputs import ORDERS
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.staging.enrich import returned_order_ids
from tillhouse.streaming.sink import (
    get_or_persist_setting,
    publish_batches,
    get_state_partition_count,
)

RETURNED_LINES = Table(
    "returned_lines",
    {
        column: ORDERS.types[column]
        for column in ("row_id", "order_id", "state", "sales", "profit")
    },
)
SEEN_LINES = Table("seen_lines", RETURNED_LINES.types)
SEEN_RETURNS = Table("seen_returns", {"order_id": "string"})


def start_matching(
    orders: DataFrame,
    returns: DataFrame,
    target: Target,
    every: str | None = None,
    salts: int | None = None,
) -> StreamingQuery:
    """Start a query that appends each distinct line to `returned_lines` once both it and its return have arrived.

    Adaptive query execution cannot split a skewed order that comes from one file, so a large order's lines are salted
    across `salts` join keys and its return is replicated to the salts in use. The default is a small multiple of the
    square root of the shuffle partition count. The salt count is persisted in the target and cannot change afterwards.
    """
    default_salts = math.ceil(2.5 * math.sqrt(get_state_partition_count(target.spark)))
    salts = get_or_persist_setting(target, "returned_lines_salts", salts, default_salts)
    lines = orders.filter(isnotnull("order_id")).select(
        *RETURNED_LINES.columns, lit(False).alias("is_return")
    )
    events = lines.unionByName(
        returned_order_ids(returns).withColumn("is_return", lit(True)),
        allowMissingColumns=True,
    )
    return publish_batches(
        events, target, "returned_lines", partial(_join_batch_with_state, salts), every
    )


def _join_batch_with_state(salts: int, draft: DraftRelease, batch: DataFrame) -> None:
    """Join new lines to all returns, and previously seen lines to new returns."""
    if RETURNED_LINES.name in draft.tables and SEEN_LINES.name not in draft.tables:
        raise RuntimeError(
            f"This target has no {SEEN_LINES.name}. Use a new one, or earlier lines would be missed."
        )
    seen_lines, seen_returns, emitted_lines = map(
        draft.read_or_empty, (SEEN_LINES, SEEN_RETURNS, RETURNED_LINES)
    )
    new_lines = draft.append(SEEN_LINES, batch.filter("NOT is_return"))
    batch_returns = materialize(
        batch.filter("is_return").select("order_id"), "arrived-returns"
    )
    new_returns = draft.append(
        SEEN_RETURNS,
        batch_returns.distinct().join(seen_returns, "order_id", "left_anti"),
    )
    matches = _get_lines_for_orders(new_lines, draft.read(SEEN_RETURNS), salts)
    if not new_returns.isEmpty():
        matches = matches.union(_get_lines_for_orders(seen_lines, new_returns, salts))
    draft.append(RETURNED_LINES, matches.subtract(emitted_lines))


def _get_lines_for_orders(lines: DataFrame, orders: DataFrame, salts: int) -> DataFrame:
    """Semi-join `lines` to `orders`. Adjacent row ids share a salt, so a small order usually has only one."""
    salted_lines = lines.withColumn(
        "salt", pmod(F.hash(shiftright("row_id", 6)), lit(salts))
    )
    salted_orders = (
        salted_lines.select("order_id", "salt").distinct().join(orders, "order_id")
    )
    return skew_safe_semi_join(salted_lines, salted_orders).select(
        *RETURNED_LINES.columns
    )
