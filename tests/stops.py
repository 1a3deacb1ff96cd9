"""Fault injection that simulates a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from dwellwatch.sources.files import Files


class SimulatedCrashError(Exception):
    """Raised instead of committing a change."""


@contextmanager
def stopping(changes_allowed: dict[str, int]) -> Iterator[None]:
    """Allow the given number of commits under each folder, then fail the next after its data files are written."""
    original_create_text = Files.create_text
    remaining_commits = dict(changes_allowed)

    def create_text_or_crash(files: Files, folder: str, name: str, text: str) -> None:
        for prefix in remaining_commits:
            if folder.startswith(f"{prefix}/"):
                remaining_commits[prefix] -= 1
                if remaining_commits[prefix] == -1:
                    raise SimulatedCrashError(folder)
        original_create_text(files, folder, name, text)

    with patch.object(Files, "create_text", create_text_or_crash):
        yield
