"""Looking at the landed files of a lake."""

from __future__ import annotations

import shutil
from pathlib import Path

from ludolake.plans import model, zone


def test_landed_files_come_in_one_answer(spark, tmp_path, monkeypatch):
    """Paths, sizes and times are those of the file system, and more files take no more calls to the JVM."""
    client, calls = spark._jvm._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **kwargs: calls.append(1) or send(*args, **kwargs))
    taken = []
    for count in (2, 60):
        for i in range(count):
            file = tmp_path / f"table {i % 3}" / f"part-{i}"
            file.parent.mkdir(exist_ok=True)
            file.write_text("x" * (i + 1))
        (tmp_path / "_SUCCESS").touch()
        calls.clear()
        found = zone.landed_files(spark, str(tmp_path))
        taken.append(len(calls))
        states = {p: p.stat() for p in tmp_path.rglob("part-*")}
        assert found == {f"file:{p}": [s.st_size, s.st_mtime_ns // 10**6] for p, s in states.items()}
    assert taken[1] <= taken[0] + 5
    assert zone.landed_files(spark, str(tmp_path / "nothing")) == {}


def test_tables_built_for_one_result_look_at_the_files_once(spark, sf0001, tmp_path, monkeypatch):
    for file in Path(sf0001).glob("*.parquet"):
        shutil.copy(file, tmp_path / file.name)
    looked = []
    landed = zone.landed_files
    monkeypatch.setattr(zone, "landed_files", lambda *args: looked.append(1) or landed(*args))
    assert model.build_games(spark, str(tmp_path)).count() > 0
    assert len(looked) == 1
