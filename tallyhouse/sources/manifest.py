"""Versioned manifests that commit completed Spark writes atomically.

Jobs write Parquet to new directories and then list them in a manifest. Nothing is overwritten, so readers never see a
failed job's output, and readers of an older version are unaffected.
"""

import json
import uuid

from py4j.protocol import Py4JJavaError

from tallyhouse.sources.janitor import PathCleaner
from tallyhouse.sources.paths import SharedPath


class ConcurrentWriteError(RuntimeError):
    """The write conflicted with another job's commit. Nothing was committed; rerun the job."""


class Manifest:
    """A small, versioned JSON document. Only one writer can create each version.

    A version is written to a staging directory, which is then renamed to the version number. A rename never replaces a
    non-empty directory, so the only requirement is a file system with atomic renames.
    """

    def __init__(self, folder: SharedPath, janitor: PathCleaner | None = None):
        self._folder = folder
        self._janitor = janitor or PathCleaner()

    def read(self) -> tuple[int, dict]:
        """Return the latest version number and its content, or ``(0, {})`` if there is none yet."""
        while version := self._latest():
            try:
                return version, self._document(version)["content"]
            except Py4JJavaError:
                # The version may have been superseded and deleted since it was listed.
                if self._latest() == version:
                    raise
        return 0, {}

    def write(self, content: dict, replacing: int) -> bool:
        """Commit the version after ``replacing``. Return False if another writer committed it first."""
        writer_id = uuid.uuid4().hex
        staging_dir = self._janitor.new_path(self._folder, "_draft-{}")
        (staging_dir / "manifest.json").write_text(
            json.dumps({"writer": writer_id, "content": content})
        )
        # Superseded versions get deleted, so a free version number does not prove that ``replacing`` is the latest.
        is_renamed = self._latest() == replacing and staging_dir.rename(
            self._version(replacing + 1)
        )
        is_committed = (
            is_renamed and self._document(replacing + 1)["writer"] == writer_id
        )
        if is_committed:
            self._janitor.own(self._version(replacing + 1))
        self._janitor.release(
            [staging_dir, self._version(replacing)] if is_committed else [staging_dir]
        )
        return is_committed

    def unused_paths(self) -> list[SharedPath]:
        """List superseded versions and staging directories."""
        names = self._folder.names()
        latest = max(filter(str.isdigit, names), default=None)
        return [self._folder / name for name in names if name != latest]

    def _latest(self) -> int:
        return int(self._folder.last_name("[0-9]*") or 0)

    def _version(self, version: int) -> SharedPath:
        return self._folder / f"{version:012d}"

    def _document(self, version: int) -> dict:
        return json.loads((self._version(version) / "manifest.json").read_text())
