"""A directory-based commit log for long-lived datasets, where listing all entries on every write is too expensive."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from haulstream.sources.files import Folder

ENTRY_NUMBER_DIGITS = 10

_METADATA_FILE = "_note.json"
_LABELS_DIR = "_labels"


def validate_label(label: str) -> str:
    """Return the label, or raise ``ValueError`` if it is not safe to use in a directory name."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


class Journal:
    """A log of ``<prefix>-<number>`` directories, numbered consecutively from 0 and committed atomically with metadata.

    Each method needs only a few file system operations, even with many entries.
    """

    def __init__(self, folder: Folder, prefix: str):
        self.folder = folder
        self._prefix = prefix
        self._known = 0

    def __len__(self) -> int:
        """Count the entries by exponential search, starting from the last known count."""
        step = 1
        while self.folder.has(self.name(self._known + step - 1)):
            self._known, step = self._known + step, 2 * step
        while step := step // 2:
            self._known += step * self.folder.has(self.name(self._known + step - 1))
        return self._known

    def name(self, entry_number: int) -> str:
        """Return the directory name of an entry."""
        return f"{self._prefix}-{entry_number:0{ENTRY_NUMBER_DIGITS}d}"

    def path(self, entry_number: int) -> str:
        """Return the path of an entry."""
        return self.folder.child(self.name(entry_number))

    def last_note(self, before: int | None = None) -> dict:
        """Return the metadata of the latest entry, or of the one preceding ``before``; empty if there is none."""
        entry_number = (len(self) if before is None else before) - 1
        return (
            self.folder.read_json(f"{self.name(entry_number)}/{_METADATA_FILE}")
            if entry_number >= 0
            else {}
        )

    def find(self, label: str) -> int | None:
        """Return the number of the entry with this label, or None if there is none."""
        if self.last_note().get("label") == validate_label(label):
            return len(self) - 1
        marker_file = f"{_LABELS_DIR}/{label}.json"
        return (
            self.folder.read_json(marker_file) if self.folder.has(marker_file) else None
        )

    @contextmanager
    def entry(self, label: str | None = None) -> Iterator[tuple[str, dict]]:
        """Yield a staging name and a metadata dict to populate, and commit them as the next entry on success."""
        # The latest label is read from metadata, so its marker can wait until now and never refers to a failed commit.
        previous_label = self.last_note().get("label")
        if previous_label and not self.folder.has(
            marker_file := f"{_LABELS_DIR}/{previous_label}.json"
        ):
            self.folder.write_json(marker_file, len(self) - 1)
        metadata = {"label": label and validate_label(label)}
        with self.folder.staged(self.name(len(self))) as staging_name:
            yield staging_name, metadata
            self.folder.write_json(f"{staging_name}/{_METADATA_FILE}", metadata)
