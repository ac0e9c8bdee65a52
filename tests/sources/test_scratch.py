from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import (
    WorkingTable,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support import list_parquet_files


def test_working_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_df = materialize(spark.range(3), "outside")
    files_before = list_parquet_files(checkpoint_dir)
    with scratch_scope():
        scoped_table = WorkingTable(spark.range(5), "inside", total=F.sum("id"))
        assert scoped_table.figures == {"total": 10}
        assert all(checkpoint_dir in file for file in scoped_table.rows.inputFiles())
    assert list_parquet_files(checkpoint_dir) == files_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_folder_does_not_delete_or_overwrite_unowned_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    folder.release_child("theirs")
    with pytest.raises(FileExistsError):
        folder.create_text("theirs", "replaced")
    assert folder.read_text("theirs") == "kept"
