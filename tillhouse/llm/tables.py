"""Corpus table definitions. Each table is stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct, to_json

from tillhouse.llm.steps import settle
from tillhouse.sources.table import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, keeping the row whose text sorts last. All rows with a null id are kept.

    Only the ids are shuffled to detect duplicates, and a table with no duplicates is returned unchanged.
    """
    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = settle(
        id_counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    deduplicated = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text", to_json("row"))).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded_ids`.

    The ids are materialized first so that Spark knows their size and, if they are small enough,
    broadcasts them instead of shuffling the texts.
    """
    return docs.join(
        settle(excluded_ids.select("doc_id"), "dropped-ids"), "doc_id", "left_anti"
    )
