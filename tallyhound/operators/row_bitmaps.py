"""Filter and annotate rows of Parquet files using bitmaps, without shuffling the rows.

A row's *address* is its file and its row index in that file. Selected addresses are encoded as bitmaps, one per row
range of a file and distinct ``mark`` value, and a second scan filters the rows against them. The bitmaps take a few
bits per row and are broadcast when small enough. Otherwise they are written to shared storage, and each task loads
only the bitmaps for the files it reads.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhound.functions.names import quoted
from tallyhound.operators.joins import fits_broadcast
from tallyhound.storage import checkpoint, qualified_uri, list_names, new_scratch_path

_WORDS_PER_BITMAP = 16
_ROWS_PER_BITMAP = 64 * _WORDS_PER_BITMAP
_BITMAPS_PER_SHARD = 1 << 16


def has_addresses(rows: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan with only projections and filters, so each row maps to one file row."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )


def get_row_address(rows: DataFrame) -> Column:
    """Return a struct of ``file`` (path hash) and ``row`` (row index). The input must satisfy ``has_addresses``."""
    metadata = rows.metadataColumn("_metadata")
    return struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )


def filter_by_address(
    rows: DataFrame, selection: DataFrame, output_column: str
) -> DataFrame:
    """Keep the rows whose ``address`` is in ``selection``, adding the corresponding ``mark`` as ``output_column``.

    Addresses must be unique and ``mark`` must be a non-null struct. The lower its cardinality, the fewer bitmaps.
    """
    bits = selection.selectExpr(
        "address.file",
        f"address.row div {_ROWS_PER_BITMAP} AS stretch",
        "mark",
        f"address.row % {_ROWS_PER_BITMAP} div 64 AS word",
        "shiftleft(1L, int(address.row % 64)) AS bit",
    )
    words = ", ".join(
        f"bit_or(if(word = {word}, bit, 0L))" for word in range(_WORDS_PER_BITMAP)
    )
    bitmaps = checkpoint(
        bits.groupBy("file", "stretch", "mark").agg(expr(f"array({words}) AS words"))
    )
    addressed = rows.select("*", get_row_address(rows).alias("_address"))
    marked = (
        _filter_by_broadcast(addressed, bitmaps)
        if fits_broadcast(bitmaps)
        else _filter_by_shard_lookup(addressed, bitmaps)
    )
    return marked.select(*map(quoted, rows.columns), col("_mark").alias(output_column))


def _filter_by_broadcast(addressed: DataFrame, bitmaps: DataFrame) -> DataFrame:
    join_condition = f"""_file = _address.file AND _stretch = _address.row div {_ROWS_PER_BITMAP}
        AND bit_get(_words[int(_address.row % {_ROWS_PER_BITMAP} div 64)], int(_address.row % 64)) = 1"""
    return addressed.join(
        broadcast(bitmaps.toDF(*(f"_{name}" for name in bitmaps.columns))),
        expr(join_condition),
    )


def _filter_by_shard_lookup(addressed: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter rows against stored bitmaps, sharded by source file. Only the addresses are sent to the Python UDF."""
    spark = bitmaps.sparkSession
    schema = to_arrow_schema(bitmaps.schema.toNullable())
    bitmap_dir = new_scratch_path(spark, "bitmaps")
    num_shards = math.ceil(bitmaps.count() / _BITMAPS_PER_SHARD)
    sharded = bitmaps.withColumn("shelf", pmod("file", num_shards)).repartition("shelf")
    sharded.sortWithinPartitions("shelf", "file").write.parquet(
        bitmap_dir, partitionBy="shelf"
    )
    uri = qualified_uri(spark, bitmap_dir)
    existing_shards = set(list_names(spark, bitmap_dir))

    def lookup_marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root = FileSystem.from_uri(uri)

        @lru_cache(maxsize=1)
        def load_bitmaps(file_id: int) -> pa.Table:
            if (shard := f"shelf={file_id % num_shards}") not in existing_shards:
                return schema.empty_table()
            return pq.read_table(
                f"{root}/{shard}",
                filesystem=filesystem,
                schema=schema,
                filters=[("file", "=", file_id)],
            )

        def lookup_file_marks(file_id: int, row_indices: np.ndarray) -> pa.Array:
            candidates = load_bitmaps(file_id).filter(
                pc.field("stretch").isin(np.unique(row_indices // _ROWS_PER_BITMAP))
            )
            words = pc.list_flatten(candidates["words"]).to_numpy().astype("<i8")
            bitmap, bit = np.divmod(
                np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little")),
                _ROWS_PER_BITMAP,
            )
            match_indices = pc.index_in(
                row_indices,
                pa.array(
                    candidates["stretch"].to_numpy()[bitmap] * _ROWS_PER_BITMAP + bit
                ),
            )
            return (
                candidates["mark"]
                .combine_chunks()
                .take(pa.array(bitmap).take(match_indices))
            )

        for file_ids, row_indices in map(pa.StructArray.flatten, batches):
            ends = pc.run_end_encode(file_ids).run_ends.to_pylist()
            runs = [
                (file_ids[start].as_py(), row_indices[start:end].to_numpy())
                for start, end in zip([0, *ends], ends)
            ]
            yield pa.concat_arrays([lookup_file_marks(*run) for run in runs])

    # Declare the UDF nondeterministic, or Spark would evaluate it once for the filter and again for the projection.
    mark_udf = arrow_udf(lookup_marks, bitmaps.schema["mark"].dataType.simpleString())
    marked = addressed.withColumn("_mark", mark_udf.asNondeterministic()("_address"))
    return marked.where("_mark IS NOT NULL")
