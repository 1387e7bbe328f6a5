"""Where jobs write, and the file-system metadata helpers."""

from hiremart import fs
from hiremart.session import new_run_dir, shared_root


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_fs_helpers(spark, tmp_path):
    folder = str(tmp_path / "t")
    assert not fs.exists(spark, folder)
    spark.range(3).write.parquet(folder)
    assert fs.is_directory(spark, folder)
    fs.touch(spark, f"{folder}/_MARK")
    assert "_MARK" in fs.child_names(spark, folder)
    fs.rename(spark, folder, str(tmp_path / "u"))
    assert not fs.exists(spark, folder) and fs.exists(spark, str(tmp_path / "u" / "_MARK"))
    assert fs.child_names(spark, str(tmp_path / "missing")) == []
