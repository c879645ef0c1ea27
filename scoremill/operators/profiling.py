"""Infer the types each string column can be cast to losslessly, as part of the write and without an extra scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, count, expr, transform

from scoremill.functions.inference import TEXT_ONLY, fitting_types
from scoremill.functions.text import column_named


class TypeProfiler:
    """Collect type metrics during the first action on ``records``, skipping columns already known to be text-only."""

    def __init__(self, records: DataFrame, known_types: Mapping[str, int]):
        self._known = known_types
        self._names = [
            name for name in records.columns if known_types.get(name) != TEXT_ONLY
        ]
        self._observation = Observation()
        # The trailing space in the temporary column name avoids collisions, since CSV column names are trimmed.
        cells = array(*map(column_named, self._names)).cast("array<string>")
        profiled = records.withColumn(
            "fits ", transform(cells, lambda cell: fitting_types(cell, lossless=True))
        )
        agg_sql = ", ".join(
            f"bit_and(`fits `[{index}])" for index in range(len(self._names))
        )
        observed = profiled.observe(
            self._observation,
            count("*").alias("rows"),
            expr(f"array({agg_sql}) AS types"),
        )
        self.records = observed.drop("fits ")

    def row_count(self) -> int:
        """Return the number of observed records."""
        return self._observation.get["rows"]

    def fitting_types(self) -> dict[str, int]:
        """Return each column's candidate type bitmask, narrowed by these records. Empty columns have no effect."""
        observed = zip(self._names, self._observation.get["types"], strict=True)
        narrowed = {
            name: self._known.get(name, mask) & mask
            for name, mask in observed
            if mask is not None
        }
        return dict(self._known) | narrowed
