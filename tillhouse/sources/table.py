"""Table definitions. Schemas are always explicit, never inferred."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name and an ordered mapping of columns to SQL types.

    `key` is the primary key, `optional` lists the nullable columns, and `references` maps foreign keys to
    the tables they reference. Parquet does not enforce these constraints, so `operators.constraints` checks them.
    `partition` is the partition column, which must never be null; partitions can be overwritten
    individually. `options` are format-specific writer options.
    """

    name: str
    types: Mapping[str, str]
    key: str | None = None
    optional: tuple[str, ...] = ()
    partition: str | None = None
    format: str = "parquet"
    references: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def like(cls, name: str, df: DataFrame) -> "Table":
        """Create a table definition from the schema of `df`."""
        return cls(name, dict(df.dtypes))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def quoted_columns(self) -> list[str]:
        return [f"`{column}`" for column in self.types]

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def empty_query(self) -> str:
        return f"SELECT {', '.join(self.casts(absent=self.columns))} LIMIT 0"

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.empty_query)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the schema. Missing optional columns are filled with null."""
        return df.selectExpr(*self.casts(absent=set(self.optional) - set(df.columns)))

    def casts(self, absent: Collection[str] = ()) -> list[str]:
        """Return SQL expressions that cast each column to its declared type, using NULL for `absent` columns."""
        source_exprs = {
            column: "NULL" if column in absent else f"`{column}`"
            for column in self.types
        }
        return [
            f"CAST({source_exprs[column]} AS {sql_type}) AS `{column}`"
            for column, sql_type in self.types.items()
        ]
