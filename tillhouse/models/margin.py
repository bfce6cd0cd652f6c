"""Linear regression of profit margin on discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regr_intercept, regr_slope, when

from tillhouse.functions.measures import line_count, all_not_null

# Coefficients within this tolerance of zero are treated as rounding noise and yield no break-even point.
EPSILON = 1e-6


def fit_margin_lines(orders: DataFrame, group_col: str = "subcategory") -> DataFrame:
    """Fit `margin = intercept + slope * discount` per group by least squares and compute the break-even discount.

    Only order lines with positive sales are used. A group with a single discount level gets null coefficients.
    """
    margin = col("profit").cast("double") / col("sales").cast("double")
    discount = col("discount").cast("double")
    discount_varies = F.min("discount") < F.max("discount")
    intercept = col("intercept")
    slope = col("slope")
    return (
        orders.filter(
            all_not_null([group_col, "discount", "profit"]) & (col("sales") > 0)
        )
        .groupBy(group_col)
        .agg(
            line_count(),
            when(discount_varies, regr_intercept(margin, discount)).alias("intercept"),
            when(discount_varies, regr_slope(margin, discount)).alias("slope"),
        )
        .withColumn(
            "break_even_discount",
            when((intercept > EPSILON) & (slope < -EPSILON), -intercept / slope),
        )
    )
