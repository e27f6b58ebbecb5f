"""Keys that last: a stored registry that numbers only what it has not seen before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators.relational import sequence_rows
from precinct.sources.storage import is_complete


class KeyRegistry:
    """Numbers from 1 for distinct values of ``columns``, kept in the folder ``root``.

    Every addition is a folder of its own, written once, and counts from the highest number so far. A number is therefore never
    changed. Adding the same values again adds nothing, and one that stopped halfway is repeated as it was, so
    a job can be run again from its start at any time. Only one job may add at a time.
    """

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str], key: str):
        self.spark, self.root, self.columns, self.key = spark, root.rstrip("/"), list(columns), key

    def _steps(self) -> list[str]:
        found: list[str] = []
        while is_complete(self.spark, step := f"{self.root}/step-{len(found):06d}"):
            found.append(step)
        return found

    def read(self) -> DataFrame | None:
        """All numbered values, with what was noted when each was added; None before the first addition."""
        steps = self._steps()
        return self.spark.read.parquet(*steps) if steps else None

    def add(self, values: DataFrame, **notes: Column) -> None:
        """Numbers the rows of ``values`` that have no number yet, in ascending order of ``columns``, which must not be NULL."""
        steps = self._steps()
        unseen, highest = values.select(*self.columns).distinct(), 0
        if steps:
            known = self.spark.read.parquet(*steps)
            unseen = unseen.join(known.select(*self.columns), self.columns, "left_anti")
            highest = known.agg(F.max(self.key)).first()[0] or 0
        numbered = sequence_rows(unseen, self.columns, self.key)
        if steps and numbered.isEmpty():
            return
        numbered.select((F.col(self.key) + highest).alias(self.key), *self.columns, *[c.alias(name) for name, c in notes.items()]).write.mode(
            "overwrite").parquet(f"{self.root}/step-{len(steps):06d}")
