"""Reports on order-to-ship lead times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, isnotnull, isnull, weekofyear

from tillhouse.functions.dates import iso_year
from tillhouse.functions.measures import line_count, order_count, shipping_days


def weekly_delays(orders: DataFrame) -> DataFrame:
    """Summarize order counts and days to ship by ISO week and ship mode.

    Lines with a missing or invalid lead time are counted in `unknown_lines`.
    """
    return (
        orders.filter(isnotnull("order_date"))
        .withColumn("days", shipping_days())
        .groupBy(
            iso_year("order_date").alias("year"),
            weekofyear("order_date").alias("week"),
            "ship_mode",
        )
        .agg(
            order_count(),
            line_count(),
            count_if(isnull("days")).alias("unknown_lines"),
            avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )
