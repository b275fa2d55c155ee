"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
the tables. All but the last return documents with their own columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm import exact_dedup, language, mixing, near_dedup, packing
from spokewise.llm.stored import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language; those without any letter go."""
    return language.keep_known_languages(docs)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return near_dedup.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that each source reaches its weight in the mix."""
    return mixing.repeat_mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mix into training sequences; the result is a row per piece with its token ids."""
    return packing.pack(docs)


STAGES = [
    ("identify language", identify_language),
    ("remove exact duplicates", remove_exact_duplicates),
    ("remove near duplicates", remove_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    tables, out = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), tables).write.parquet(out)
