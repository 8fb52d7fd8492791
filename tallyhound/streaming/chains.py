"""Streaming convergence diagnostics for a running MCMC sampler."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhound.operators.summaries import chain_diagnostics, chain_moments
from tallyhound.sources.changelog import ChangeLogTable
from tallyhound.streaming.runner import StreamingJob, upsert_into
from tallyhound.tables import DRAW_FIELDS, to_ddl_schema


class ChainMonitor(StreamingJob):
    """Updates ``diagnostics`` with each parameter's mean, dispersion and convergence after every micro-batch.

    State is limited to a few running moments per parameter and chain, regardless of chain length.
    """

    @property
    def _diagnostics(self) -> ChangeLogTable:
        return self.keyed_table("diagnostics", ["parameter"])

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.format("parquet").schema(
            to_ddl_schema(DRAW_FIELDS)
        )

    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        writer = upsert_into(
            chain_moments(stream_df), self._diagnostics, finish=chain_diagnostics
        )
        # Use complete mode: diagnostics need all of a parameter's chains, including those not updated in this batch.
        return {"diagnostics": writer.outputMode("complete")}

    def read(self) -> DataFrame:
        return self._diagnostics.read()
