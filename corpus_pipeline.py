"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last return
the columns of the documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import decontamination, disclosure, near_duplicates, packing, quality_rules
from skytrace.llm.rows import stored, undisturbed
from skytrace.settings import fresh_dir
from skytrace.sources.tables import read_table


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the text now has it."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return undisturbed(docs, "text", lambda plain: quality_rules.judge(plain).where("kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near duplicates one row, that with the smallest id; null ids come last.

    Ids can be null or repeated, so rows are told apart by id and text.  A sieve of
    those that are not the only one of their class to stay keeps most texts from being shuffled.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = stored(
        near_duplicates.near_duplicates(keyed, "_row")
        .groupBy("_row")
        .agg(F.first("component_id").alias("component_id"), F.count("*").alias("copies"))
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "copies")
    chosen = stored(
        classes.join(keyed.select("_row", "doc_id").distinct(), "_row")
        .groupBy("component_id")
        .agg(F.min(order).alias("best"))
        .select("best._row", "best.copies")
    )
    single, repeated = chosen.where("copies = 1"), chosen.where("copies > 1")
    others = classes.join(single, "_row", "left_anti").select(F.col("_row").alias("key"))
    bits = spark.sparkContext.broadcast(near_duplicates.sieve(others))
    doubtful = F.pandas_udf(lambda rows: pd.Series(near_duplicates.passes(bits.value, rows.to_numpy())), "boolean")
    sifted = keyed.withColumn("_doubtful", doubtful("_row"))
    doubted = sifted.where("_doubtful")
    kept = sifted.where("not _doubtful").unionAll(doubted.join(single, "_row", "left_semi").select(*sifted.columns))
    if not repeated.isEmpty():
        once = doubted.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.unionAll(once.select(*sifted.columns))
    return kept.select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return counted(decontamination.without_items(docs, read_table(spark, data_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by general words."""
    return counted(disclosure.sanitise(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is kept in the shared work folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
