"""Files that tasks write to shared storage themselves, and a log of external calls made of such files.

A file is written under a hidden name and then renamed, so readers see it whole or not at all.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_whole(path: str, data: bytes) -> None:
    """Write a file so that it appears whole; one that is already there is replaced."""
    system, target = located(path)
    folder, name = posixpath.split(target)
    system.create_dir(folder, recursive=True)
    hidden = f"{folder}/_{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(hidden) as out:
        out.write(data)
    system.move(hidden, target)


def read_file(path: str) -> bytes | None:
    """The file's bytes, or None if there is no such file."""
    system, target = located(path)
    if system.get_file_info(target).type != fs.FileType.File:
        return None
    with system.open_input_stream(target) as source:
        return source.read()


class CallLog:
    """What each external call gave, saved as soon as it ends and read before the next is made.

    So a task that fails halfway, or a whole run that starts again with the same folder,
    repeats no call that has ended. Two copies of one task running side by side still could:
    keep ``spark.speculation`` off for such jobs.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _path(self, key: tuple) -> str:
        return f"{self.folder}/{hashlib.sha256(json.dumps(key).encode()).hexdigest()}.json"

    def get(self, *key) -> dict | None:
        saved = read_file(self._path(key))
        return None if saved is None else json.loads(saved)

    def put(self, answer: dict, *key) -> dict:
        write_whole(self._path(key), json.dumps(answer).encode())
        return answer

    def once(self, call: Callable[[], dict], *key) -> dict:
        """The saved answer for the key; without one, that of the call, which is then saved."""
        saved = self.get(*key)
        return self.put(call(), *key) if saved is None else saved
