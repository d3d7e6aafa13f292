"""Language identification from hashed subwords, with calibrated rejection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.llm.rows import with_columns
from skytrace.llm.subwords import Features, Model, labelled_sample, train
from skytrace.llm.textbytes import Texts, byte_class
from skytrace.sources.tables import read_table

#: texts that the model learns from, at most (about)
SAMPLE = 3000
UNKNOWN = "und"
FEATURES = Features(grams=(3, 4))
ADDED = T.StructType(
    [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)
LETTERS = byte_class(bytes([*range(65, 91), *range(97, 123)]))


def learn_languages(rows: DataFrame, most: int = SAMPLE) -> Model:
    """A model of the languages in ``lang`` from a sample of the rows (doc_id, text, lang).

    Rows without text or language teach nothing.
    """
    table = labelled_sample(rows.where("text IS NOT NULL AND lang IS NOT NULL"), "doc_id", most)
    texts = table.column("text").combine_chunks()
    return train(texts if isinstance(texts, pa.Array) else texts.chunk(0), table.column("lang").to_pylist(), FEATURES)


def has_letters(texts: Texts) -> np.ndarray:
    """True for texts with a letter of any script."""
    out = texts.per_text(LETTERS[texts.data]) > 0
    for i in np.flatnonzero(~out & (np.diff(texts.starts) > 0)).tolist():
        text = texts.data[texts.starts[i] : texts.starts[i + 1]].tobytes().decode(errors="replace")
        out[i] = any(map(str.isalpha, text))
    return out


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the calibrated probability of the language.  ``accepted`` is
    false where it is too low to be trusted.  A null text or one without letters gets ``und`` with
    score 0 and is not accepted.  Only the text is looked at.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: Texts, rows: pa.RecordBatch) -> dict:
        known = has_letters(texts) & (model_labels != (None,))
        found = sent.value.probabilities(texts)
        best = found.argmax(axis=1)
        score = np.where(known, found.max(axis=1), 0.0)
        return {
            "lang_pred": [model_labels[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
            "score": score,
            "accepted": known & (score >= sent.value.threshold),
        }

    model_labels = model.labels
    return with_columns(docs, text, ADDED, work)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
