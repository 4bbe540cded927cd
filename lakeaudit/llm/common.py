"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.session import new_work_dir


#: Folder that holds this package.
PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder.

    Python workers on this machine can import the package from then on, wherever the session was
    started; on other machines it has to be installed or shipped with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and joins on the
    result start from a plain scan, which adaptive execution can split when a key is hot.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of narrow ``df`` when it has at most ``max_rows`` rows; else leave the
    join to be shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``ids``; rows with a NULL id stay."""
    gone = broadcast_if_bounded(ids.select(F.col("doc_id").alias("gone_id")).distinct(), 500_000)
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of ``text``, with A-Z in lower case; blanks are those of ASCII."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few decoded texts are held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
