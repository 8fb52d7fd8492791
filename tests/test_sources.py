"""Tests for table writes, stage caching and checkpoints."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from tallyhound.sources.stages import StageCache
from tallyhound.storage import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    releasing_scratch,
    get_shared_folder,
)
from tallyhound.tables import save_table, checkpoint_to_parquet
from tests.helpers import get_file_mtimes


@pytest.mark.parametrize("write", [save_table])
def test_failed_overwrite_preserves_existing_output(spark, tmp_path, write):
    write(spark.range(3), str(tmp_path), "result")
    original_mtimes = get_file_mtimes(tmp_path / "result")
    with pytest.raises(Exception, match="stopped"):
        write(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            str(tmp_path),
            "result",
        )
    assert get_file_mtimes(tmp_path / "result") == original_mtimes
    write(spark.range(9), str(tmp_path), "result")
    assert not set((tmp_path / "result").glob("part-*")) & set(original_mtimes)


def test_stage_is_reused_only_when_complete_and_inputs_unchanged(spark, tmp_path):
    source = tmp_path / "input.txt"
    source.write_text("one")
    builds = []

    def run_stage(**settings):
        cache = StageCache(spark, str(tmp_path / "out")).depending_on(
            [str(source)], **settings
        )
        return cache.table(
            "stage", lambda: builds.append(settings) or spark.range(len(builds))
        ).count()

    assert (run_stage(seed=1), run_stage(seed=1), run_stage(seed=2)) == (1, 1, 2)
    source.write_text("another")
    assert (run_stage(seed=2), run_stage(seed=2)) == (3, 3)
    (tmp_path / "out" / "stage" / "_FINISHED").unlink()
    assert run_stage(seed=2) == 4


def test_releasing_scratch_deletes_only_scratch_tables_created_in_scope(
    spark, tmp_path
):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    existing_df = checkpoint_to_parquet(spark.range(1), "earlier")
    with releasing_scratch():
        outer_df = checkpoint_to_parquet(existing_df, "outer")
        with pytest.raises(InterruptedError), releasing_scratch():
            inner_df = checkpoint_to_parquet(outer_df, "inner")
            raise InterruptedError
        saved_df = save_table(outer_df, str(tmp_path), "result")
    assert [exists(df) for df in (existing_df, outer_df, inner_df, saved_df)] == [
        True,
        False,
        False,
        True,
    ]


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpoint(spark.range(1))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.glob("rdd-*/part-*"))
    checkpointed_df = checkpoint(spark.range(0, 9, 1, 3))
    assert (
        len(set(checkpoint_dir.glob("rdd-*/part-*")) - files_before) == 3
        and checkpointed_df.count() == 9
    )
    assert checkpoint_dir.is_relative_to(urlparse(get_shared_folder(spark)).path)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(conf={CHECKPOINT_DIR_KEY: "/shared"}, sparkContext=context)
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
