from pathlib import Path
from types import SimpleNamespace

import pytest

from docktide import storage
from docktide.sources.task_files import create_file, open_file
from tests.helpers import settings


def make_stub_session(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_configured_checkpoint_dir(spark, out):
    storage.get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {storage.CHECKPOINT_DIR_KEY: out}):
            materialized_df = storage.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(out in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_stub_session(master))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    assert Path(storage.get_checkpoint_dir(make_stub_session("local[2]"))).is_dir()


def test_json_round_trips_and_missing_or_truncated_file_returns_none(spark, tmp_path):
    path = tmp_path / "deep" / "document.json"
    assert storage.read_json(spark, str(path)) is None
    storage.write_json(spark, str(path), {"station": "Övre 港", "mae": [0.1]})
    assert storage.read_json(spark, str(path)) == {"station": "Övre 港", "mae": [0.1]}
    (tmp_path / "cut.json").write_text(path.read_text()[:10])
    assert storage.read_json(spark, str(tmp_path / "cut.json")) is None


def test_write_table_overwrites_table_but_not_unrelated_files(spark, tmp_path, out):
    storage.write_table(spark.range(3), out)
    assert storage.write_table(spark.range(2), out).count() == 2
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            storage.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_state_falls_back_to_previous_version_after_partial_write(spark, tmp_path):
    state_dir = str(tmp_path)
    storage.commit_state(spark, state_dir, storage.read_state(spark, state_dir), slot=0)
    (tmp_path / "state-0.json").write_text('{"version": 2, "sl')
    assert storage.read_state(spark, state_dir) == {"slot": 0, "version": 1}


def test_create_file_is_atomic_and_overwrites_on_retry(tmp_path):
    uri = f"file:{tmp_path}/100% new/part-0"
    with pytest.raises(InterruptedError), create_file(uri) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("*/[!.]*"))
    for content in (b"first attempt", b"retry"):
        with create_file(uri) as stream:
            stream.write(content)
    assert open_file(uri).read() == b"retry"
