"""Monthly KPIs with exact distinct counts, updated incrementally as order lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import order_month
from tillhouse.functions.measures import line_count, money_totals
from tillhouse.sources.inputs import MONEY_TOTAL
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.streaming.sightings import deduplicate_stream
from tillhouse.streaming.sink import upsert_running_totals, publish_batches

MONTHLY_KPIS = Table(
    "monthly_kpis",
    {
        "order_month": "date",
        "line_count": "bigint",
        "sales": MONEY_TOTAL,
        "profit": MONEY_TOTAL,
        "order_count": "bigint",
        "customer_count": "bigint",
    },
)


def start_monthly_kpis(
    orders: DataFrame, target: Target, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains monthly line counts, sales, profit, and distinct order and customer counts.

    Streaming does not support distinct aggregations, so each line is unpivoted into three contributions
    to its month: its order id, its customer id, and its amounts, keyed by the batch timestamp.
    Deduplicating these gives the increments for each batch. State is partitioned by id rather than
    by month alone, which avoids sending the whole current month to one task.
    """
    contributions = expr("""
        stack(3,
            'order', order_id, NULL, NULL,
            'customer', customer_id, NULL, NULL,
            'amounts', string(unix_micros(current_timestamp())), sales, profit
        ) AS (kind, id, sales, profit)
    """)
    unpivoted = orders.select(order_month(), contributions).filter(isnotnull("id"))
    deduplicated = deduplicate_stream(
        unpivoted, ["order_month", "kind", "id"], [line_count(), *money_totals()]
    )
    return publish_batches(
        deduplicated, target, "monthly_kpis", _add_contributions, every, "update"
    )


def _add_contributions(draft: DraftRelease, contributions: DataFrame) -> None:
    kind = col("kind")
    counts = {
        "line_count": when(kind == "amounts", col("line_count")),
        "order_count": when(kind == "order", 1),
        "customer_count": when(kind == "customer", 1),
    }
    upsert_running_totals(
        draft, MONTHLY_KPIS, ["order_month"], contributions.withColumns(counts)
    )
