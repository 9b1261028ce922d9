"""Versioned, immutable JSON metadata files, each written atomically."""

import json
import uuid
from bisect import bisect_left

from playhead.sources.folders import Folder


def get_latest_version(root: Folder) -> int:
    """Return the latest version, or 0. Versions are contiguous, so an exponential search avoids a directory listing."""
    upper_bound = 1
    while root.has(_version_path(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda version: not root.has(_version_path(version)),
        )
        - 1
    )


def read_version(root: Folder, version: int) -> dict:
    """Return the metadata of the given version, or an empty dict for version 0."""
    return json.loads(root.read_text(_version_path(version))) if version else {}


def write_version(root: Folder, version: int, metadata: dict) -> None:
    """Commit a new version. Fails if another writer has already committed that version."""
    temp_path = f"versions/_{uuid.uuid4().hex}"
    root.write_text(temp_path, json.dumps(metadata))
    root.move(temp_path, _version_path(version))


def _version_path(version: int) -> str:
    return f"versions/{version:08d}.json"
