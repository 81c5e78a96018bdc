"""Fault injection helpers: crash a job just before a commit, or corrupt files that it should not read."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from farelake.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a node failure."""


@contextmanager
def stopping_before_commit_to(output: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to the named output, then raise `SimulatedCrash` before the next one."""
    create_text = files.create_text
    commit_counter = count()

    def create_or_crash(spark, path: str, text: str) -> None:
        if f"/{output}/_versions/" in path and next(commit_counter) >= after:
            raise SimulatedCrash(f"stopped before a commit to {output}")
        create_text(spark, path, text)

    with patch.object(files, "create_text", create_or_crash):
        yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with null bytes so that any job reading them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
