"""Quality classifier: learned vectors of hashed words and character n-grams."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.llm.rows import with_columns
from skytrace.llm.subwords import Features, Model, Training, labelled_sample, train
from skytrace.llm.textbytes import Texts
from skytrace.sources.tables import read_table

#: labelled texts that the model learns from, at most (about)
SAMPLE = 6000
#: case and symbols tell good prose from bad, so they stay
FEATURES = Features(grams=(2, 3, 4), words=True, lower=False)
ADDED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Model:
    """A model of ``labels.quality`` (0 or 1) from a sample of the labelled texts."""
    marked = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    chosen = docs.sparkSession.createDataFrame(labelled_sample(marked, "doc_id", most))
    table = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    texts = table.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else texts.chunk(0)
    return train(texts, table.column("quality").to_pylist(), FEATURES, Training(epochs=5))


def score_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``score``, the probability of label 1, and ``predicted``.

    Null and empty texts get the score of a text without words.  A model that
    has never seen label 1 scores 0 throughout.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    good = model.labels.index(1) if 1 in model.labels else None

    def work(texts: Texts, rows: pa.RecordBatch) -> dict:
        found = sent.value.probabilities(texts)
        score = found[:, good] if good is not None else found[:, 0] * 0
        return {"score": score, "predicted": (score >= 0.5).astype("int32")}

    return with_columns(docs, text, ADDED, work)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of them is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs.withColumn("held_out", held_out), model).drop("text")
