"""Reading, staging and Arrow helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.session import run_dir


#: The folder that holds this library.
_HOME = str(Path(__file__).resolve().parents[2])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table.  Python workers get this library's folder on their
    module path, for sessions that were started elsewhere."""
    found = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if _HOME not in found:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*found, _HOME]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Small rows in a file of a staged table whose size is known.
ROWS_A_FILE = 500_000


def staged(df: DataFrame, purpose: str, rows: int | None = None, rows_a_file: int = ROWS_A_FILE) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, its
    lineage cut, and safe from lost executors.  If it is known to have at most
    ``rows`` rows, it is written in as few files as they need."""
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    (df if rows is None else df.repartition(rows // rows_a_file + 1)).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read; a null text counts as empty.
    Whatever other columns the table has, their names cannot clash."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def with_id(docs: DataFrame, fields: str) -> T.StructType:
    """Output schema: the id in its own type, then ``fields`` in DDL."""
    own = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    return T.StructType([own, *T._parse_datatype_string(fields).fields])


def slices(batches: Iterable[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes, or one long row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
