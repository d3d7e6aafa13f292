"""Adding columns to rows in Python, one bounded slice of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.llm.textbytes import Texts, slices
from skytrace.settings import fresh_dir, ship_code

#: values of the added columns, in any form that ``pyarrow.array`` takes
Columns = Mapping[str, object]


def quoted(names: list[str]) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in names]


def undisturbed(docs: DataFrame, text: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` returns for the texts, with the columns of ``docs`` and no others.

    ``work`` gets the texts as column ``text``, which it may change.  The other columns have
    names there that it doesn't use, so they come back as they were.
    """
    names = {name: "text" if name == text else f"_given_{number}" for number, name in enumerate(docs.columns)}
    done = work(docs.select(*(F.col(quoted([name])[0]).alias(plain) for name, plain in names.items())))
    return done.select(*(F.col(plain).alias(name) for name, plain in names.items()))


def stored(frame: DataFrame) -> DataFrame:
    """The same rows read from a table in the shared work folder.

    Written once and compressed, it outlives lost executors, and joins know its size.
    """
    path = fresh_dir(frame.sparkSession, "corpus")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_columns(
    docs: DataFrame,
    text: str,
    added: T.StructType,
    work: Callable[[Texts, pa.RecordBatch], Columns],
) -> DataFrame:
    """All columns of ``docs`` plus those that ``work`` returns for its texts.

    ``work`` gets a slice of the texts and the rows they belong to.  An added
    column replaces one of the same name, except that the text column itself
    can be both read and replaced.  Nothing is shuffled.
    """
    if text not in docs.columns:
        raise ValueError(f"no column {text!r}")
    new = added.fieldNames()
    held = [field for field in docs.schema.fields if field.name not in new]
    read = [*held, *(field for field in docs.schema.fields if field.name in new)]
    names = [field.name for field in read]

    def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(added)
        for batch in batches:
            for low, high, texts in slices(batch.column(names.index(text))):
                rows = batch.slice(low, high - low)
                found = work(texts, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.columns[: len(held)],
                        *(pa.array(found[field.name], type=field.type) for field in schema),
                    ],
                    names=[*names[: len(held)], *new],
                )

    ship_code(docs.sparkSession)
    chosen = docs.select(*quoted(names))
    return chosen.mapInArrow(worked, T.StructType([*held, *added.fields]))
