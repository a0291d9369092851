"""Changes that a stream collects beside a stored table and folds into it at intervals.

A micro-batch only writes its own rows, so its cost doesn't grow with the table.  Every batch
has a folder of its own: a batch that is replayed after a failure replaces its rows.  Folding is
a keyed merge, so folding the same changes twice, after a stop in between, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import path_exists

_BATCH = "_batch"


class ChangeTable:
    """Waiting changes under ``path``, which must live and end with the stream's checkpoint."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.changes = f"{path.rstrip('/')}/waiting"
        self.folded = f"{path.rstrip('/')}/folded"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows."""
        rows.write.mode("overwrite").parquet(f"{self.changes}/{_BATCH}={batch_id}")

    def fold(self, merge: Callable[[DataFrame], object]) -> None:
        """Hand all rows since the last fold to ``merge``, then note how far it came."""
        if not path_exists(self.spark, self.changes):
            return
        done = -1
        if path_exists(self.spark, self.folded):
            done = self.spark.read.schema("last_batch long").parquet(self.folded).agg(F.max("last_batch")).first()[0]
        waiting = self.spark.read.parquet(self.changes).filter(F.col(_BATCH) > done)
        last = waiting.agg(F.max(_BATCH)).first()[0]
        if last is not None:
            merge(waiting.drop(_BATCH))
            self.spark.createDataFrame([(last,)], "last_batch long").coalesce(1).write.mode("append").parquet(self.folded)
