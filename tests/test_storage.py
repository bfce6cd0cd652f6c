"""Tests for the storage size of the warehouse's Parquet files."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit, xxhash64

from tests.builders import line, staging, values
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.tables import SALES_FACT

NUM_LINES = 20_000


def test_fact_ids_are_sorted_and_compress_to_under_one_byte_per_row(spark, target):
    # Generate synthetic order lines, two per order, in pseudorandom order.
    template = staging(spark, [line(0)])
    constant_columns = {
        column: lit(value) for column, value in template.orders.first().asDict().items()
    }
    id_columns = {
        "row_id": col("id") + 10**10,
        "order_id": expr("format_string('WEB-%010d', id div 2)"),
    }
    orders_df = (
        spark.range(NUM_LINES)
        .orderBy(xxhash64("id"))
        .withColumns({**constant_columns, **id_columns})
        .to(template.orders.schema)
    )
    load_warehouse(template._replace(orders=orders_df), target)

    (folder,) = target.current().paths(SALES_FACT.name)
    files = [
        pq.ParquetFile(path)
        for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
    ]
    row_ids_per_file = [file.read(["row_id"])["row_id"].to_pylist() for file in files]
    compressed_sizes = [
        file.metadata.row_group(0).column(index).total_compressed_size
        for file in files
        for index in (0, 1)
    ]
    assert sum(compressed_sizes) < NUM_LINES
    assert sum(map(len, row_ids_per_file)) == NUM_LINES and all(
        row_ids == sorted(row_ids) for row_ids in row_ids_per_file
    )
    assert sorted(values(target.current().read(SALES_FACT), *id_columns)) == sorted(
        values(orders_df, *id_columns)
    )
