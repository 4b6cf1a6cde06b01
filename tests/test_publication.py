import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from answerloom import OutputFolder
from answerloom.session import create_local_dataframe
from answerloom.sinks.publication import OutputLocation
from answerloom.storage.filesystem import FileSystem
from answerloom.storage.leases import Lease, LeaseLost
from tests.support import read_saved_records, collect_tuples


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing ``except Exception`` handlers."""


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path), lease_seconds=1)


def save(outputs, text):
    return outputs.save(
        create_local_dataframe(outputs.spark, [(text,)], "text string"), "run"
    )


def crash_before_final_rename(outputs, text):
    original_rename = FileSystem.rename

    def rename_or_crash(fs, source, target):
        if "_staging" in source:
            raise SimulatedCrash
        original_rename(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", rename_or_crash)
        save(outputs, text)
    assert not Path(outputs.path_of("run", "jsonl")).exists()


def test_old_output_is_readable_after_crash_until_recovery_publishes_new_output(
    spark, outputs
):
    save(outputs, "old")
    crash_before_final_rename(outputs, "new")
    assert collect_tuples(outputs.locate("run").read(spark)) == [("old",)]
    outputs.recover()
    assert read_saved_records(outputs.path_of("run", "jsonl")) == [{"text": "new"}]
    outputs.retire("run")
    with pytest.raises(FileNotFoundError):
        outputs.locate("run")


def test_next_writer_preserves_staged_output_of_crashed_writer(spark, outputs):
    crash_before_final_rename(outputs, "paid for")
    latest = save(outputs, "latest")
    assert collect_tuples(outputs.locate("run").read(spark)) == [("latest",)]
    assert read_saved_records(latest.replaced_path) == [{"text": "paid for"}]


def test_concurrent_writers_are_isolated_and_output_stays_available(
    spark, tmp_path, monkeypatch
):
    original_rename = FileSystem.rename
    monkeypatch.setattr(
        FileSystem, "rename", lambda *args: time.sleep(0.03) or original_rename(*args)
    )
    location = OutputLocation(
        FileSystem(spark, str(tmp_path)), f"{tmp_path}/run.jsonl", 5
    )

    def publish(writer_id):
        (tmp_path / f"staged{writer_id}").mkdir()
        (tmp_path / f"staged{writer_id}/part-{writer_id}").touch()
        return location.replace(f"{tmp_path}/staged{writer_id}")

    publish(0)
    with ThreadPoolExecutor(6) as pool:
        writers = [pool.submit(publish, writer_id) for writer_id in range(1, 7)]
        while not all(writer.done() for writer in writers):
            assert location.current()
    folders = [location.current(), *(writer.result() for writer in writers)]
    contents = sorted(
        [entry.name for entry in Path(folder).iterdir()] for folder in folders
    )
    assert contents == [[f"part-{writer_id}"] for writer_id in range(7)]
    assert not list((tmp_path / "_leases/run.jsonl").iterdir())


def test_active_writer_keeps_lease_and_stale_writer_is_fenced(spark, tmp_path):
    lease = Lease(FileSystem(spark, str(tmp_path)), str(tmp_path), seconds=1.5)
    recovered_intents = []
    first = lease.acquire("first", recovered_intents.append)
    with ThreadPoolExecutor(1) as pool:
        second = pool.submit(lease.acquire, "second", recovered_intents.append)
        time.sleep(2.5)
        first.confirm()
        assert not second.done()
        first.abandon()
        second.result().release()
    with pytest.raises(LeaseLost):
        first.confirm()
    assert (recovered_intents, lease.intents()) == (["first"], [])
