"""Reclaims storage from superseded data, limited to paths written by the current run."""

import threading
import time
import uuid
from collections.abc import Iterable
from datetime import timedelta
from itertools import accumulate

from tallyhouse.sources.paths import SharedPath

# How long readers may keep using a table version after it has been superseded.
DEFAULT_GRACE = timedelta(minutes=15)


class PathCleaner:
    """Tracks the paths created by one run. Other paths are never deleted, even if a commit marker references them."""

    def __init__(self):
        self._made: set[str] = set()
        self._released: dict[str, tuple[SharedPath, float]] = {}
        self._sweeping = threading.Lock()

    def new_path(self, parent: SharedPath, name_template: str = "{}") -> SharedPath:
        """Generate and register a unique output path for this run."""
        return self.own(parent / name_template.format(uuid.uuid4().hex))

    def own(self, path: SharedPath) -> SharedPath:
        """Register a path as created by this run."""
        self._made.add(str(path))
        return path

    def release(self, paths: Iterable[SharedPath]) -> None:
        """Mark paths as no longer used by new readers, starting the grace period for those this run created."""
        for path in paths:
            components = str(path).split("/")
            owned_prefixes = self._made.intersection(
                accumulate(components, "{}/{}".format)
            )
            if any(
                ".." not in str(path).removeprefix(prefix) for prefix in owned_prefixes
            ):
                self._released.setdefault(str(path), (path, time.monotonic()))

    def sweep(self, grace_period: timedelta = DEFAULT_GRACE) -> dict[str, int]:
        """Delete paths released at least ``grace_period`` ago and return the bytes freed per path. Safe to rerun."""
        freed_bytes = {}
        with self._sweeping:
            for path_str, (path, released_at) in list(self._released.items()):
                if time.monotonic() - released_at >= grace_period.total_seconds():
                    if path.exists():
                        freed_bytes[path_str] = path.size()
                        path.remove()
                    self._made.discard(path_str)
                    del self._released[path_str]
        return freed_bytes
