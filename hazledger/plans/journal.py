"""Persistent progress tracking for resumable refreshes."""

from __future__ import annotations

import json
import threading

from hazledger.settings import Settings
from hazledger.sources import files
from hazledger.sources.store import Store, Table


class RefreshJournal:
    """Track the tables completed by the latest refresh in a JSON file at the store root.

    An entry is valid only for the same run date and parameters, and only while the table version matches the one
    the refresh wrote. If an entry cannot be verified, for example after a partial write, the table is rebuilt.
    """

    def __init__(self, store: Store, settings: Settings, resume: bool):
        self._store = store
        self._lock = threading.Lock()
        self._path = f"{store.root}/_refresh.json"
        self._settings = settings.as_record()
        self._finished: dict[str, str | None] = self._load() if resume else {}
        self._save()

    def is_finished(self, table: Table) -> bool:
        """Return whether the table's current version was written by this refresh."""
        return table.name in self._finished and self._finished[
            table.name
        ] == self._store.version(table)

    def mark_finished(self, table: Table) -> None:
        """Record the table's current version as the output of this refresh."""
        self._finished[table.name] = self._store.version(table)
        self._save()

    def mark_unfinished(self, table: Table) -> None:
        """Invalidate the table's entry so that it is rebuilt."""
        self._finished.pop(table.name, None)
        self._save()

    def _load(self) -> dict[str, str | None]:
        record = files.read_json_object(self._store.spark, self._path)
        return record["finished"] if record.get("settings") == self._settings else {}

    def _save(self) -> None:
        with self._lock:
            record = {"settings": self._settings, "finished": self._finished.copy()}
            files.write_text(self._store.spark, self._path, json.dumps(record))
