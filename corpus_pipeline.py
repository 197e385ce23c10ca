"""From raw documents to packed training sequences.

``run(spark, base_dir)`` applies the stages in order to ``documents``. Every
stage but the last returns rows with the columns of ``documents``; each result is
written as Parquet to the shared folder and read again by the next stage, so a
stage that is interrupted starts from the files before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import exact_copies, language, metric_join, packing, tiling
from vigil.session import materialize, table_path


def with_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a letter in their text; those without a language label get the predicted one, if any was learned.

    No document goes for its language or for a doubtful prediction.
    """
    # the row travels as one column, so that no name in it can clash with the prediction's
    named = language.with_language(docs.select(F.struct("*").alias("row"), "text"), language.train(docs))
    named = named.where((F.col("lang_pred") != "und") | F.rlike("text", F.lit(r"\p{L}")))
    label = F.coalesce("row.lang", F.nullif("lang_pred", F.lit("und")))
    return named.select(F.col("row").withField("lang", label).alias("row")).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group connected by links of at least 80 % common 5-word shingles."""
    return metric_join.one_of_each(docs, n=5, percent=80)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return tiling.without_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", with_known_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
