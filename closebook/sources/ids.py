"""Allocation of IDs that are unique across concurrent callers and processes."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import suppress

from closebook.sources.files import Files, SequentialFileLog


class IdAllocator:
    """Allocate increasing IDs of several types, starting above ``max_ids``, the highest IDs in use elsewhere.

    Each allocation is a numbered log file that records the last IDs issued. Only one caller can create the next file;
    the others read it and retry with the next number. No locks are held, so a crashed caller cannot block the others.
    """

    def __init__(self, files: Files, folder: str, max_ids: Mapping[str, int]) -> None:
        self._files = files
        self._grants = SequentialFileLog(files, folder)
        self._highest = max_ids

    def take(self, **counts: int) -> dict[str, int]:
        """Reserve the requested number of consecutive IDs per type, and return the starting ID for every type."""
        while True:
            sequence_number = self._grants.newest()
            allocated = (
                json.loads(self._grants.read(sequence_number))
                if sequence_number
                else {}
            )
            last_ids = {
                id_type: max(max_id, allocated.get(id_type, 0))
                for id_type, max_id in self._highest.items()
            }
            allocation = {
                id_type: last_id + counts.get(id_type, 0)
                for id_type, last_id in last_ids.items()
            }
            with suppress(FileExistsError):
                self._files.create_text(
                    self._grants.path(sequence_number + 1),
                    json.dumps(allocated | allocation),
                )
                return {id_type: last_id + 1 for id_type, last_id in last_ids.items()}
