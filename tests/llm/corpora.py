"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.llm.tables import DOCUMENTS

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text with almost no repeated word n-grams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions, prefix: str = "changed") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    positions = set(positions)
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "naïve ÉTÉ 日本語 text 🙂 \x00 end",
    "x" * 200_000,
    "again " * 3000,
    generate_text(120_000, seed=-1),
]


def documents(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS.ddl).coalesce(partitions)


def awkward(docs: DataFrame, *conflicting_columns: str) -> DataFrame:
    """Append two duplicates of document 0, one with a null ID, and add `conflicting_columns` to test name collisions."""
    first_doc = docs.filter("doc_id = 0")
    extended_df = (
        docs.union(first_doc)
        .union(first_doc.withColumn("doc_id", lit(None).cast("long")))
        .coalesce(3)
    )
    return extended_df.withColumns({name: lit("clash") for name in conflicting_columns})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
