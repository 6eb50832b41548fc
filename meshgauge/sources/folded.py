"""Merge-on-read state built from appended deltas, so update cost scales with the new data only."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.sources.tables import Table
from meshgauge.sources.warehouse import Warehouse

_DELTA_COLUMNS = ("level", "delta")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose deltas are merged into the current state at read time.

    Once a level has ``fan_in`` deltas, they are compacted into one delta at the next level.
    Both the number of deltas and the write amplification therefore grow logarithmically.

    Attributes:
        fold: Merge function that reduces a DataFrame to one with the same columns. Row order,
            duplicates and earlier partial merges must not affect the result, which makes it
            safe to interrupt an update at any point.
    """

    warehouse: Warehouse
    name: str
    fold: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    @property
    def deltas(self) -> Table:
        return self.warehouse.table(self.name, *_DELTA_COLUMNS)

    def read(self) -> DataFrame:
        """Merge all deltas and return the current state."""
        return self.fold(self.deltas.read().drop(*_DELTA_COLUMNS))

    def add(self, df: DataFrame) -> None:
        """Append the rows as a new delta and compact any full levels."""
        self._write(df, 0)
        for level in itertools.count():
            level_deltas = [
                delta for delta in self.deltas.partitions() if int(delta[0]) == level
            ]
            if len(level_deltas) < self.fan_in:
                return
            self._write(
                self.deltas.read_partitions(level_deltas).drop(*_DELTA_COLUMNS),
                level + 1,
            )
            self.deltas.drop_partitions(level_deltas)

    def _write(self, df: DataFrame, level: int) -> None:
        delta_id = 1 + max(
            (int(delta) for _, delta in self.deltas.partitions()), default=0
        )
        partition_columns = {
            "level": F.lit(level),
            "delta": F.lit(delta_id).cast("long"),
        }
        self.deltas.append(self.fold(df).withColumns(partition_columns), regroup=False)
