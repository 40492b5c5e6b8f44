"""Persistence for small state that must survive restarts, such as a reader's cursor."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from tailrace.errors import ConflictError
from tailrace.functions.positions import Cursor
from tailrace.sources.folders import StagingFolder, Folder

STATE_FILE = "state.json"
# Retain old versions because a monitor may still be reading one while newer ones are saved.
RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class ReaderProgress:
    """A reader's committed offsets and in-flight fetch.

    Attributes:
        cursor: All records at or below these offsets have been delivered.
        fetch_no: The sequence number of the next fetch.
        fetching: The end offsets of that fetch, set once delivery has started. A restart replays
            exactly this range under the same number, so consumers can detect the duplicate.
    """

    cursor: Cursor
    fetch_no: int = 0
    fetching: Cursor | None = None


class Bookmark:
    """A persisted `ReaderProgress`. Saved state takes precedence over the `initial` cursor."""

    def __init__(self, folder: Folder, initial: Cursor | None = None):
        self._folder = folder
        self._own_versions: list[StagingFolder] = []
        versions = folder.names("version-")
        self._version = int(versions[-1].removeprefix("version-")) if versions else 0
        if versions:
            state = (folder / versions[-1]).read_json(STATE_FILE)
            cursors = {
                name: _with_int_keys(state[name]) for name in ("cursor", "fetching")
            }
            self.progress = ReaderProgress(**state | cursors)
        else:
            self.progress = ReaderProgress(dict(initial or {}))
            self.save()

    def save(self, **changes: object) -> None:
        """Save the updated progress. Raises `ConflictError` if another process has modified it."""
        progress = replace(self.progress, **changes)
        name = f"version-{self._version + 1:012d}"
        with self._folder.draft() as stage:
            stage.write_json(STATE_FILE, vars(progress))
            if (
                not stage.publish(self._folder / name)
                or self._folder.names("version-")[-1] != name
            ):
                raise ConflictError(f"another reader is using {self._folder}")
        self.progress, self._version = progress, self._version + 1
        self._own_versions.append(stage)
        if len(self._own_versions) > RETAINED_VERSIONS:
            self._own_versions.pop(0).remove()


def get_or_store_value(folder: Folder, value: Any) -> Any:
    """Return the value stored in `folder`, storing `value` first if there is none."""
    if not folder.exists():
        with folder.parent.draft() as stage:
            stage.write_json(STATE_FILE, value)
            stage.publish(folder)
    return folder.read_json(STATE_FILE)


def _with_int_keys(raw: dict[str, int] | None) -> Cursor | None:
    return (
        None
        if raw is None
        else {int(partition): offset for partition, offset in raw.items()}
    )
