"""Deduplicate pooled provider records to one record per animal."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import replace
from functools import partial, reduce
from typing import Literal, get_args

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhound.functions.fields import DEAD
from tallyhound.functions.names import quoted
from tallyhound.operators import dedup, legacy_dedup, match_keys
from tallyhound.operators.match_rows import (
    DEFAULT_SPEC,
    DedupSpec,
    in_file_order,
    to_match_rows,
    restore_fields,
)
from tallyhound.operators.merging import (
    ROW_COUNT_AGGREGATE,
    keep_last,
    with_merged_row_count,
)
from tallyhound.operators.ranking import with_row_number
from tallyhound.plans.ingest import export_records, write_parsed_lines
from tallyhound.plans.profiling import profile_columns
from tallyhound.sources.delimited import RECORD_CSV, format_from_header, parse_lines
from tallyhound.sources.exports import write_csv
from tallyhound.sources.lines import PLAIN_LINES, LineLayout, read_lines
from tallyhound.sources.stages import StageCache
from tallyhound.sources.standard_csv import infer_column_types, pool_csv
from tallyhound.storage import (
    checkpoint,
    releasing_scratch,
    new_scratch_path,
    subfolder_path,
)
from tallyhound.tables import (
    BLOCK_COLUMNS,
    CORE_COLUMNS,
    load_table,
    save_table,
    table_path,
)

logger = logging.getLogger(__name__)

Mode = Literal["documented", "as_coded"]
MODES = get_args(Mode)

_PHASES = (
    dedup.drop_exact_copies,
    dedup.merge_same_chip,
    dedup.merge_linked_chips,
    dedup.merge_same_postcode,
)
# Selects a record's core columns from a match row. The match row must include the provider column.
CORE_OF_MATCH_ROW = ("provider", "block.*", "chip", "chip2", "postcode", "status")


def get_surviving_rows(
    records: DataFrame,
    spec: DedupSpec = DEFAULT_SPEC,
    mode: Mode = "documented",
    restorable: bool = False,
) -> DataFrame:
    """Return the match rows that survive all four phases under the documented or as-coded rules."""
    dedup_module = legacy_dedup if mode == "as_coded" else dedup
    return dedup_module.deduplicate(
        to_match_rows(records, _get_spec_for_mode(spec, mode), restorable=restorable)
    )


def get_surviving_records(
    records: DataFrame, spec: DedupSpec = DEFAULT_SPEC, mode: Mode = "documented"
) -> DataFrame:
    """Return the full records for the rows from ``get_surviving_rows``, with their reconciled status."""
    return restore_fields(
        get_surviving_rows(records, spec, mode, restorable=True),
        records,
        _get_spec_for_mode(spec, mode),
    )


def _get_spec_for_mode(spec: DedupSpec, mode: Mode) -> DedupSpec:
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}, not {mode!r}")
    # The as-coded rules count and keep every column, including the original name.
    return replace(spec, dropped=()) if mode == "as_coded" else spec


@releasing_scratch()
def deduplicate_table(
    records: DataFrame,
    output: str,
    spec: DedupSpec = DEFAULT_SPEC,
    mode: Mode = "documented",
) -> DataFrame:
    """Deduplicate records, write the survivors with all their fields to ``survivors``, and return them."""
    return save_table(get_surviving_records(records, spec, mode), output, "survivors")


@releasing_scratch()
def deduplicate_csv(
    spark: SparkSession,
    input_path: str,
    output: str,
    spec: DedupSpec = DEFAULT_SPEC,
    mode: Mode = "documented",
    *,
    layout: LineLayout = PLAIN_LINES,
    own_header: bool = False,
) -> DataFrame:
    """Deduplicate pooled CSV files into ``records_csv`` and return the exported records.

    Files are parsed with the pooled record schema or, with ``own_header``, the columns in their header. Line
    numbers serve as record IDs. Also writes the parsed records to ``parsed``, rejected lines to ``quarantine``
    and the column profile to ``completeness``.
    """
    lines_df = read_lines(spark, input_path, layout)
    text_format = format_from_header(lines_df) if own_header else RECORD_CSV
    parsed_df, _ = write_parsed_lines(parse_lines(lines_df, text_format), output)
    columns = [quoted(name) for name in text_format.fields]
    profile_df = save_table(
        profile_columns(parsed_df.selectExpr(*columns)), output, "completeness"
    )
    logger.info(
        "Read %d records with %d columns",
        profile_df.filter("scope = 'all'").first().n_rows,
        len(columns),
    )

    records_df = parsed_df.selectExpr(f"line_id AS {quoted(spec.row_id)}", *columns)
    return export_records(get_surviving_records(records_df, spec, mode), output)


@releasing_scratch()
def deduplicate_standard_csv(
    spark: SparkSession,
    input_path: str,
    output: str,
    spec: DedupSpec = DEFAULT_SPEC,
    mode: Mode = "documented",
    *,
    infer_types: bool = True,
) -> DataFrame:
    """Deduplicate CSV files that may have multiline quoted fields into ``records_csv``, which can be re-ingested.

    ``pool_csv`` stores the input once and quarantines malformed records. With ``infer_types``, numeric columns are
    compared numerically, so 7 equals 7.0; columns that identify the animal always remain strings. The types are
    written to ``column_types``. Survivors are written to ``survivors`` and returned. Under the documented rules they
    include ``copies``, the size of each one's exact-duplicate group (``_copies`` if the input already has that column).
    """
    raw_df = pool_csv(
        spark, input_path, output, spec.row_id, required=spec.roles[1:]
    ).records
    identity_columns = [*spec.roles, *CORE_COLUMNS, *DEFAULT_SPEC.dropped]
    dtypes = infer_column_types(
        raw_df, keep_as_text=identity_columns if infer_types else raw_df.columns
    )
    dtypes_df = spark.createDataFrame(
        pa.table({"column_name": list(dtypes), "column_type": list(dtypes.values())})
    )
    save_table(dtypes_df.coalesce(1), output, "column_types")
    records_df = raw_df.select(
        *(col(quoted(name)).cast(dtype) for name, dtype in dtypes.items())
    )

    if mode == "documented":
        match_df = to_match_rows(records_df, spec, fingerprints=True, restorable=True)
        match_df = dedup.drop_exact_copies(
            with_merged_row_count(match_df), ROW_COUNT_AGGREGATE
        )
        copies_col = "_copies" if "copies" in map(str.lower, dtypes) else "copies"
        deduped_df = restore_fields(
            dedup.deduplicate(match_df.withColumnRenamed("merged_rows", copies_col)),
            records_df,
            spec,
            [copies_col],
        )
    else:
        deduped_df = get_surviving_records(records_df, spec, mode)
    survivors_df = save_table(deduped_df, output, "survivors")
    write_csv(
        survivors_df.select(
            *(quoted(name) for name in survivors_df.columns if name in dtypes)
        ),
        output,
        "records_csv",
    )
    return survivors_df


@releasing_scratch()
def deduplicate_in_phases(
    spark: SparkSession,
    input_path: str,
    output: str,
    spec: DedupSpec = DEFAULT_SPEC,
    last_phase: int = 4,
) -> list[DataFrame]:
    """Write each phase's survivors to ``phase_1``, ``phase_2``, ... and return the input followed by those tables.

    The phases run on match rows, which are stored in ``_matches``, and each export restores the full records from the
    input. A restart reuses stages completed on the same input. The tables retain ``is_sparse`` because merging can
    fill in a missing status, which must not change a record's rank.
    """
    if not 1 <= last_phase <= len(_PHASES):
        raise ValueError(
            f"the last phase must be from 1 to {len(_PHASES)}, not {last_phase}"
        )
    stage_cache = StageCache(spark, output).depending_on([input_path], spec=spec)
    records_df = spark.read.parquet(input_path)
    records_df = records_df.withColumn("is_sparse", spec.is_sparse(records_df))
    spec = replace(spec, sparse_flag="is_sparse")

    match_df = to_match_rows(records_df, spec, fingerprints=True, restorable=True)
    futures = []
    match_cache = replace(stage_cache, folder=subfolder_path(output, "_matches"))
    # No phase depends on an export, so exports run concurrently with later phases.
    with ThreadPoolExecutor(last_phase) as pool:
        for phase, phase_fn in enumerate(_PHASES[:last_phase], 1):
            match_df = match_cache.table(
                f"phase_{phase}", partial(phase_fn, match_df.drop("n_chips"))
            )
            export_fn = partial(
                stage_cache.table,
                f"phase_{phase}",
                partial(restore_fields, match_df, records_df, spec),
            )
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(export_fn)
                )
            )
    return [records_df, *(future.result() for future in futures)]


def phase_losses(tables: list[DataFrame]) -> DataFrame:
    """Count rows kept and removed per provider and phase, given the input followed by each phase's survivors."""
    all_phases_df = reduce(
        DataFrame.unionByName,
        [
            df.selectExpr(f"{phase} AS phase", "provider", "status")
            for phase, df in enumerate(tables)
        ],
    )
    phase_count_exprs = [
        f"struct({phase} AS phase, count_if(phase = {phase}) AS rows_kept,"
        f" count_if(phase = {max(phase - 1, 0)}) - count_if(phase = {phase}) AS rows_removed,"
        f" count_if(phase = {phase} AND status = '{DEAD}') AS dead_rows)"
        for phase in range(len(tables))
    ]
    return (
        all_phases_df.groupBy("provider")
        .agg(expr(f"array({', '.join(phase_count_exprs)}) AS phases"))
        .selectExpr("provider", "inline(phases)")
        .select("phase", "provider", "rows_kept", "rows_removed", "dead_rows")
    )


def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per animal using the documented rules."""
    survivors_df = deduplicate_table(
        load_table(spark, data_dir, "raw_records"), new_scratch_path(spark, "dedup")
    )
    return survivors_df.select("row_id", *CORE_COLUMNS)


def dedup_records_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per animal using the legacy as-coded rules that produced the earlier figures."""
    records_df = load_table(spark, data_dir, "raw_records")
    return deduplicate_table(
        records_df, new_scratch_path(spark, "dedup"), mode="as_coded"
    ).select("row_id", *CORE_COLUMNS)


def dedup_phase_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows removed per provider and phase from the phase exports."""
    phase_dfs = deduplicate_in_phases(
        spark, table_path(data_dir, "raw_records"), new_scratch_path(spark, "phases")
    )
    return phase_losses(phase_dfs)


def dedup_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase 1 only: return survivors with their copy count and position, ordering sparse rows last."""
    match_df = to_match_rows(
        load_table(spark, data_dir, "raw_records"), fingerprints=True
    )
    match_df = match_df.select("row_id", "is_sparse", "checksum", "fingerprint")
    deduped_df = dedup.drop_exact_copies(
        with_merged_row_count(match_df), ROW_COUNT_AGGREGATE
    )
    return with_row_number(
        checkpoint(deduped_df), dedup.FIRST, "new_position"
    ).withColumnRenamed("merged_rows", "copies")


def _load_core_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_file_order(
        to_match_rows(load_table(spark, data_dir, "raw_records"), carry=["provider"])
    )


def dedup_by_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase 2 only: return one record per block and chip."""
    merged_df = dedup.merge_same_chip(
        with_merged_row_count(_load_core_rows(spark, data_dir)), ROW_COUNT_AGGREGATE
    )
    return merged_df.select("row_id", *CORE_OF_MATCH_ROW, "merged_rows")


def dedup_by_second_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase 3 only: return one record per connected component of chips within a block."""
    merged_df = dedup.merge_linked_chips(
        with_merged_row_count(_load_core_rows(spark, data_dir)), ROW_COUNT_AGGREGATE
    )
    return merged_df.select("row_id", *CORE_OF_MATCH_ROW, "merged_rows", "n_chips")


def dedup_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase 4 only: merge chipless records into records with the same block and postcode."""
    merged_df = dedup.merge_same_postcode(
        with_merged_row_count(_load_core_rows(spark, data_dir)), ROW_COUNT_AGGREGATE
    )
    return merged_df.select("row_id", *CORE_OF_MATCH_ROW, "merged_rows")


def expand_second_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record, plus an alias row for its second chip if it has one."""
    expanded_df = match_keys.expand_second_chips(
        load_table(spark, data_dir, "raw_records")
    )
    return expanded_df.select(
        "row_id", "is_alias", "match_chip", *BLOCK_COLUMNS, "status"
    )


def drop_aliased_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records whose chip is the second chip of another record in the same block."""
    return match_keys.drop_aliased(_load_core_rows(spark, data_dir)).select(
        "row_id", *CORE_OF_MATCH_ROW
    )


def keep_last_per_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last chipped record for each block, postcode and status."""
    chipped_df = with_merged_row_count(
        _load_core_rows(spark, data_dir).filter("chip IS NOT NULL")
    )
    latest_df = keep_last(
        chipped_df, [*dedup.LOCALITY, "status"], ["row_id"], ROW_COUNT_AGGREGATE
    )
    return latest_df.selectExpr(
        "row_id", *CORE_OF_MATCH_ROW, "merged_rows AS group_rows"
    )
