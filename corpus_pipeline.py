"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which contains the labels and
benchmark tables. All stages except the last preserve their input columns, regardless of column names. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from aisleflow.llm import decontamination, jaccard, mixing, quality, sharding
from aisleflow.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    read_table,
    training_labels,
)
from aisleflow.session import build_session, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is treated as empty, and duplicate rows get the same prediction. With no labels, all rows are kept.
    """
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Rows with no ID or no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, and all rows sharing their IDs. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Null counts as a source, and copies keep the original ID."""
    plan = mixing.plan_mixture(
        mixing.measure_documents(docs), mixing.cycling_weights(SOURCE_WEIGHTS)
    )
    return mixing.mix_sources(docs, plan)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, overwriting any such columns. Duplicates are assigned independently."""
    return sharding.shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each result in the shared scratch directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled training shards."
    )
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("shards", help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.corpus), args.shards)


if __name__ == "__main__":
    main()
