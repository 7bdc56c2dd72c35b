"""Tests for atomic metadata file creation and scratch storage."""

import errno
import os
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from quotelake.session import run_together
from quotelake.sources.files import Folder
from quotelake.sources.scratch import (
    releasing_stashes,
    create_scratch_folder,
    checkpoint_to_parquet,
)


@pytest.mark.parametrize("has_hard_links", [True, False])
def test_only_one_concurrent_writer_creates_file(
    spark, tmp_path, monkeypatch, has_hard_links
):
    if not has_hard_links:
        monkeypatch.setattr(
            os, "link", Mock(side_effect=OSError(errno.EPERM, "no hard links"))
        )
    folder = Folder.at(spark, str(tmp_path / "records"))
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(lambda writer: folder.create_text("1", str(writer)), range(8))
        )
    assert created.count(True) == 1
    assert folder.read_text("1") == str(created.index(True))
    assert folder.names() == ["1"]


def test_checkpoints_are_deleted_on_scope_exit_unless_retained(spark):
    def input_files_exist(df):
        return all(Folder.at(spark, file).exists() for file in df.inputFiles())

    with releasing_stashes():
        with releasing_stashes() as retain:
            [temp_df] = run_together(
                spark, lambda: checkpoint_to_parquet(spark.range(5))
            )
            retained_df = retain(temp_df.filter("id > 2"))
        assert not input_files_exist(temp_df) and retained_df.count() == 2
    assert not input_files_exist(retained_df)


def test_checkpoint_writes_to_shared_checkpoint_dir(spark):
    files = checkpoint_to_parquet(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")
