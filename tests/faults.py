"""Fault injection helpers that simulate a crash partway through a job."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest import mock

from orderloom.sources.files import Location


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_publishing(
    table_name: str, after_versions: int = 0
) -> AbstractContextManager:
    """Allow ``after_versions`` commits to the table, then fail the next after writing its files."""
    original_rename = Location.rename
    attempts = count()

    def rename_or_crash(source: Location, target: Location) -> None:
        if _is_version_of(table_name, target) and next(attempts) >= after_versions:
            raise SimulatedCrash(table_name)
        original_rename(source, target)

    return mock.patch.object(Location, "rename", rename_or_crash)


def crash_after_publishing(table_name: str) -> AbstractContextManager:
    """Fail right after a version of the table has been published."""
    original_rename = Location.rename

    def rename_and_crash(source: Location, target: Location) -> None:
        original_rename(source, target)
        if _is_version_of(table_name, target):
            raise SimulatedCrash(table_name)

    return mock.patch.object(Location, "rename", rename_and_crash)


def _is_version_of(table_name: str, file: Location) -> bool:
    return f"/{table_name}/versions/" in file.path
