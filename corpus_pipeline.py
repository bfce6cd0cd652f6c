"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a Spark session, the output of the previous stage, and the data directory containing the
labels and benchmark tables. All stages except the last return exactly the columns of the documents table.

The first stage drops null and empty texts, the second drops duplicate `doc_id`s, and the third drops rows
with a null `doc_id`. A null language or source forms its own group, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import decontamination, mixing, near_duplicates, pii, quality_rules
from tillhouse.llm.queries import STANDARD_MIX
from tillhouse.llm.steps import settle
from tillhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillhouse.session import get_spark_session
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated per language."""
    docs = DOCUMENTS.conform(docs)
    return quality_rules.filter_by_quality(
        docs, quality_rules.calibrate(docs, read_input(spark, sf_dir, LABELS))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (at least 80% similarity on 5-word shingle sets)."""
    return near_duplicates.drop_near_duplicates(DOCUMENTS.conform(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        DOCUMENTS.conform(docs), read_input(spark, sf_dir, BENCHMARK)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    docs = DOCUMENTS.conform(docs)
    return _update_char_counts(pii.redact(docs, pii.train_pii_model(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard mix: document chunks repeated according to source weight, in read order per shard."""
    return _update_char_counts(
        mixing.build_mixed_corpus(DOCUMENTS.conform(docs), STANDARD_MIX)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next.
    Only the final stage's checkpoint is retained.
    """
    docs = read_input(spark, sf_dir, DOCUMENTS)
    with workspace(spark) as run_outside_workspace:
        for name, stage in STAGES[:-1]:
            docs = settle(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return run_outside_workspace(settle, stage(spark, docs, sf_dir), name)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a data folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="the folder to write the mix to, which must not exist"
    )
    options = parser.parse_args()
    run(get_spark_session(), options.source).write.parquet(options.target)
