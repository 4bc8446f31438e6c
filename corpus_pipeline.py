"""From raw documents to packed training sequences: language, near duplicates, mix, packing.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model or statistics it needs on ``docs``.
All stages except the last preserve the input columns, regardless of their names. Nulls, duplicate
rows and empty tables are handled as documented by the operators in ``segmentry.llm``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm import jobs, language, packing
from segmentry.llm.near_duplicates import drop_near_duplicates
from segmentry.llm.staging import materialize, use_small_batches
from segmentry.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain no letters or are unlikely to be in any trained language."""
    use_small_batches(spark)
    return language.filter_by_language(docs, language.train_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so that each source meets its target weight."""
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return jobs.build_weighted_mix(docs).repeat(nested_df).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, into chunks that pack into 2048-token sequences."""
    use_small_batches(spark)
    return jobs.build_training_chunks(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("result", help="a new Parquet table for the sequences")
    options = parser.parse_args()
    packing.assemble_sequences(run(build_session(), options.data_dir)).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()
