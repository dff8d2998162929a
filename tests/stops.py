"""Fault injection helpers that interrupt a job after it writes its output but before it records its progress."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import ModuleType

import pytest


@contextmanager
def stopped_at_record(module: ModuleType, number: int, completed: bool = False):
    """Inject and expect a failure on the module's ``number``-th JSON write, truncating the file unless ``completed``."""
    original_write_json = module.write_json
    call_counter = count(1)

    def write_then_fail(spark, path, content):
        original_write_json(spark, path, content)
        if next(call_counter) == number:
            if not completed:
                Path(path).write_bytes(b"")
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(module, "write_json", write_then_fail)
        yield


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }
