"""Stand-ins for a key-value store and a search index: one small file per entry in a folder."""

from __future__ import annotations

import json
import os
import sys
import tempfile
import urllib.parse

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import test modules


def _atomic_write(path: str, text: str) -> None:
    folder = os.path.dirname(path)
    fd, tmp = tempfile.mkstemp(dir=folder, prefix=".tmp-")
    with os.fdopen(fd, "w", encoding="utf-8") as handle:
        handle.write(text)
    os.replace(tmp, path)


class FolderHashClient:
    """A hash store kept as one small file per field under a shared folder (for tests and
    single-machine use): writing a field replaces its file atomically."""

    def __init__(self, root: str):
        self.root = root

    def hset(self, name: str, mapping: dict[str, str | None]) -> None:
        folder = os.path.join(self.root, urllib.parse.quote(name, safe=""))
        os.makedirs(folder, exist_ok=True)
        for key, val in mapping.items():
            _atomic_write(os.path.join(folder, urllib.parse.quote(key, safe="")),
                          json.dumps(val))

    def close(self) -> None:
        return None


class FolderSearchClient:
    """A search index kept as one JSON file per document id under a shared folder."""

    def __init__(self, root: str):
        self.root = root

    def bulk_index(self, index: str, docs: list[tuple[str, str]]) -> None:
        folder = os.path.join(self.root, urllib.parse.quote(index, safe=""))
        os.makedirs(folder, exist_ok=True)
        for doc_id, source in docs:
            _atomic_write(os.path.join(folder, urllib.parse.quote(doc_id, safe="")), source)

    def close(self) -> None:
        return None


def read_folder_store(root: str, name: str) -> dict[str, str]:
    """Contents of a folder-backed hash or index: ``{key: stored text}``."""
    folder = os.path.join(root, urllib.parse.quote(name, safe=""))
    out = {}
    for entry in sorted(os.listdir(folder)):
        if entry.startswith(".tmp-"):
            continue
        with open(os.path.join(folder, entry), encoding="utf-8") as handle:
            out[urllib.parse.unquote(entry)] = handle.read()
    return out
