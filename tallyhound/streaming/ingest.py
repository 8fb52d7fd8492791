"""Streaming ingestion of provider CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhound.sources.delimited import RECORD_CSV, parse_lines, with_outcome
from tallyhound.sources.lines import PLAIN_LINES, LineLayout, split_line_numbers
from tallyhound.storage import subfolder_path
from tallyhound.streaming.runner import StreamingJob
from tallyhound.tables import RECORD_FIELDS, to_ddl_schema

_ORIGIN_FIELDS = {"line_id": "bigint", "file_name": "string"}
_OUTCOME_FIELDS = {
    "outcome": "string",
    "bad_values": "int",
    "line": "string",
    "reason": "string",
}


@dataclass(frozen=True)
class CsvIngest(StreamingJob):
    """Appends a text stream to ``parsed``, storing accepted lines as typed records and rejected lines as raw text.

    A stream has no file order to derive line numbers from, so ``line_id`` is null unless ``layout`` is numbered.
    """

    layout: LineLayout = PLAIN_LINES

    def reader(self) -> DataStreamReader:
        options = {"lineSep": self.layout.terminator} if self.layout.terminator else {}
        return (
            self.spark.readStream.format("text")
            .schema("value string")
            .options(**options)
        )

    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        if self.layout.numbered:
            df = split_line_numbers(stream_df)
        else:
            df = stream_df.selectExpr(
                "bigint(NULL) AS line_id",
                "_metadata.file_name AS file_name",
                "value AS line",
            )
        return {
            "parsed": self.append_to(
                with_outcome(parse_lines(df, RECORD_CSV)), "parsed"
            ).partitionBy("outcome")
        }

    def read(self) -> DataFrame:
        return (
            self._stored()
            .filter("outcome = 'accepted'")
            .select(*_ORIGIN_FIELDS, "bad_values", *RECORD_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return (
            self._stored()
            .filter("outcome = 'rejected'")
            .select(*_ORIGIN_FIELDS, "line", "reason")
        )

    def summary(self) -> DataFrame:
        """Return the line count and ``line_id`` range per outcome and provider."""
        return (
            self._stored()
            .groupBy("outcome", "provider")
            .agg(
                count("*").alias("n_lines"),
                F.min("line_id").alias("first_line_id"),
                F.max("line_id").alias("last_line_id"),
            )
        )

    def _stored(self) -> DataFrame:
        fields = {**_ORIGIN_FIELDS, **_OUTCOME_FIELDS, **RECORD_FIELDS}
        return self.spark.read.schema(to_ddl_schema(fields)).parquet(
            subfolder_path(self.output, "parsed")
        )
