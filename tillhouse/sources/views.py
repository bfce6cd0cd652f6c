"""Catalog views that expose published tables by name to SQL users and dashboard tools."""

from functools import partial

from tillhouse.session import run_concurrently
from tillhouse.sources.release import Release
from tillhouse.sources.table import Table


def register_views(release: Release, namespace: str) -> None:
    """Create the namespace if needed, then create or replace a view for each Parquet table in the release."""
    spark = release.spark
    location = f"{release.root.path}/_catalog"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(location)}"
    )
    view_statements = (
        f"CREATE OR REPLACE VIEW `{namespace}`.`{table.name}` AS {_build_select_sql(release, table)}"
        for table in release.tables.values()
        if table.format == "parquet"
    )
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in view_statements)
    )


def _build_select_sql(release: Release, table: Table) -> str:
    base = f"{release.root.path}/{table.name}"
    folders = ",".join(release.folders[table.name])
    if not folders:
        return table.empty_query
    relation = (
        f"parquet.`{base}/{{{folders}}}` WITH ('basePath' = {_quote_sql_string(base)})"
    )
    return f"SELECT {', '.join(table.casts())} FROM {relation}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
