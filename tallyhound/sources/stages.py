"""Cached stage outputs that let interrupted jobs resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhound.storage import file_fingerprint, read_text, subfolder_path, write_text
from tallyhound.tables import save_table

logger = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class StageCache:
    """A cache of one job's tables, each marked with its provenance once it is fully written.

    A table is reused only if its marker matches the current inputs and settings. Partially
    written or stale tables are rebuilt.
    """

    spark: SparkSession
    folder: str
    provenance: str = ""

    def depending_on(self, paths: Sequence[str] = (), **settings: object) -> StageCache:
        """Return a cache in the same folder whose provenance also includes these input files and settings."""
        dependencies = {
            "inputs": [file_fingerprint(self.spark, path) for path in paths],
            **settings,
        }
        line = json.dumps(dependencies, sort_keys=True, default=repr)
        return StageCache(self.spark, self.folder, f"{self.provenance}{line}\n")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, calling ``build`` only on a cache miss."""
        path = subfolder_path(self.folder, name)
        if (
            read_text(self.spark, subfolder_path(path, FINISHED_MARKER))
            == self.provenance
        ):
            logger.info("Reusing the finished stage %s", name)
            return self.spark.read.parquet(path)
        table = save_table(build(), self.folder, name)
        write_text(self.spark, path, FINISHED_MARKER, self.provenance)
        return table
