"""Tests for the shared storage folder, marker files and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from roadmetrics import storage
from roadmetrics.session import run_concurrently


def test_checkpoints_and_scratch_folders_use_configured_folder(spark):
    shared_folder = spark.conf.get(storage.CHECKPOINT_SETTING)
    checkpoints_before = set(Path(shared_folder).glob("*/rdd-*"))
    checkpointed_df = storage.checkpoint(spark.range(10))
    assert set(Path(shared_folder).glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 10
    assert storage.create_scratch_folder(spark).startswith(f"file:{shared_folder}/")


def test_cluster_requires_configured_shared_folder():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_markers_round_trip(spark, tmp_path):
    marker_path = str(tmp_path / "progress" / "stage")
    assert storage.read_marker(spark, marker_path) is None
    for text in ("完成", ""):
        storage.write_marker(spark, marker_path, text)
        assert storage.read_marker(spark, marker_path) == text


def test_concat_parts_preserves_order_and_bypasses_driver_jvm(spark, tmp_path):
    def get_bytes_read() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    folder = tmp_path / "two words"
    parts = [b"first\n", "完成\r\n".encode() * 300_000, b"", b"last\n"]
    storage.make_folder(spark, str(folder))
    for index, part in enumerate(parts):
        (folder / f"part-{index}").write_bytes(part)
    bytes_before = get_bytes_read()
    storage.concat_parts(spark, f"file:{folder}")
    assert get_bytes_read() - bytes_before == 0
    assert list(folder.iterdir()) == [folder / "part-0"]
    assert (folder / "part-0").read_bytes() == b"".join(parts)


def test_work_folder_is_removed_only_on_success_and_siblings_are_kept(spark, tmp_path):
    (tmp_path / "bystander").touch()
    with storage.folder_kept_on_failure(spark, str(tmp_path)):
        pass
    with pytest.raises(KeyError), storage.folder_kept_on_failure(
        spark, str(tmp_path)
    ) as failed_folder:
        raise KeyError
    assert set(tmp_path.iterdir()) == {tmp_path / "bystander", Path(failed_folder)}


def test_run_concurrently_preserves_order_and_finishes_all_actions_before_raising(
    spark,
):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    other_action = Mock()
    with pytest.raises(KeyError):
        run_concurrently(spark, [Mock(side_effect=KeyError), other_action])
    other_action.assert_called_once()
