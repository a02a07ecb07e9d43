"""What the training-data operators share: materialised tables and size-checked joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import sinks, tables

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Most rows of a small side that may be broadcast; above it the join shuffles.
BROADCAST_ROWS = 50_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(root, name))


#: Parquet's writer and reader hold a row group whole. For rows of megabytes: few to a group, and its size is looked at after each row.
LONG_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


stored = sinks.stored


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join a side that is usually small; ``small`` should be cheap to count.

    It is broadcast only after its rows are counted; a larger one takes a
    shuffled join, whose hot keys adaptive execution splits.
    """
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return big.join(F.broadcast(small) if few else small, list(on), how)
