"""Builders for small test inputs. All names, locations and amounts are synthetic."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.inputs import FRACTION, MONEY, ORDERS, PEOPLE, RETURNS
from tillhouse.sources.release import Release
from tillhouse.sources.table import Table
from tillhouse.staging.load import Staging

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    MONEY: pa.decimal128(18, 4),
    FRACTION: pa.decimal128(9, 4),
    "decimal(28,4)": pa.decimal128(28, 4),
}
STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}

DEFAULT_ORDER_LINE = {
    "order_date": "2019-03-07",
    "ship_date": "2019-03-09",
    "ship_mode": "Ground",
    "customer_id": "c1",
    "customer_name": "Ada Oak",
    "segment": "Private",
    "country": "Utopia",
    "city": "Boston",
    "state": "Massachusetts",
    "postal_code": "02108",
    "region": "Coast",
    "product_id": "p1",
    "category": "Devices",
    "subcategory": "Lamps",
    "product_name": "Lamp",
    "sales": "100",
    "quantity": 1,
    "discount": "0",
    "profit": "10",
}


def line(row_id: int | None, **changes) -> dict:
    """Build a valid order line with an `order_id` derived from `row_id`. `changes` overrides the defaults."""
    return {"row_id": row_id, "order_id": f"o{row_id}", **DEFAULT_ORDER_LINE, **changes}


def update(update_id: int, changed_at: str, row_id: int, **changes) -> dict:
    return {"update_id": update_id, "changed_at": changed_at, **line(row_id, **changes)}


def csv_line(row: Mapping | tuple) -> str:
    """Serialize a row in the CSV format of the source feeds."""
    fields = (
        "" if value is None else str(value)
        for value in (row.values() if isinstance(row, Mapping) else row)
    )
    return ",".join(
        '"' + field.replace('"', '""') + '"' if '"' in field or "," in field else field
        for field in fields
    )


def make_landing_rows(
    raw_lines: Iterable[str],
    feed: str = "orders",
    file_name: str | None = None,
    first_id: int = 1,
) -> list[tuple]:
    return [
        (first_id + index, feed, file_name or f"{feed}.csv", index + 1, text)
        for index, text in enumerate(raw_lines)
    ]


def make_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples. Dates and decimals may be passed as strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        parse = STRING_PARSERS.get(dtype.partition("(")[0])
        values = [record.get(name) for record in records]
        values = [
            parse(str(value)) if parse and value is not None else value
            for value in values
        ]
        return pa.array(values, ARROW_TYPES[dtype])

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.types.items()}
    )


def make_dataframe(
    spark: SparkSession,
    table: Table | Mapping[str, str],
    rows: Iterable[Mapping | tuple],
) -> DataFrame:
    table = table if isinstance(table, Table) else Table("rows", table)
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def orders(spark: SparkSession, *lines: Mapping) -> DataFrame:
    return make_dataframe(spark, ORDERS, lines)


def staging(
    spark: SparkSession,
    lines: Iterable[Mapping],
    returns=(),
    people=(("Cora", "Coast"),),
) -> Staging:
    return Staging(
        make_dataframe(spark, ORDERS, lines),
        make_dataframe(spark, RETURNS, returns),
        make_dataframe(spark, PEOPLE, people),
    )


def add_parquet_file(
    data_dir: Path, table: Table, rows: Iterable[Mapping | tuple]
) -> None:
    """Add one Parquet file to an input table in `data_dir`."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def get_shared_partitions(
    table: Table | str, first: Release, second: Release
) -> set[str]:
    """Return the partition values for which two releases share data files."""
    shared_files = set(first.read(table).inputFiles()) & set(
        second.read(table).inputFiles()
    )
    return {Path(file).parent.name.partition("=")[2] for file in shared_files}


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples (scalars if one column is given), with decimals as floats and dates as strings."""

    def to_primitive(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    rows = [
        tuple(map(to_primitive, row)) for row in df.select(*columns or ["*"]).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
