"""Blue-green publishing of outputs.

Overwriting a folder deletes the old data before the new data exists, so each output has two slots.
The next version is written to the inactive slot and becomes active when an empty version marker is created there.
This needs no rename, works on object stores, and does not affect readers of the previous version.
"""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from cardlake.sources import files

log = logging.getLogger(__name__)

SLOTS = ("blue", "green")
PUBLISH_MARKER_PREFIX = "_published_"


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder that holds the current version of the output at ``path``."""
    return _get_slot_path(path, _get_latest_version(spark, path))


def publish(spark: SparkSession, path: str, overwrite: Callable[[str], None]) -> None:
    """Call ``overwrite`` on the inactive slot and activate that slot if the write succeeds."""
    version = _get_latest_version(spark, path) + 1
    inactive_slot = _get_slot_path(path, version)
    files.require_replaceable(spark, inactive_slot)
    overwrite(inactive_slot)
    files.touch(spark, f"{inactive_slot}/{PUBLISH_MARKER_PREFIX}{version}")
    log.info("published version %d of %s", version, path)


def _get_latest_version(spark: SparkSession, path: str) -> int:
    markers = files.glob_paths(spark, path, f"*/{PUBLISH_MARKER_PREFIX}*")
    return max(
        (int(marker.rpartition(PUBLISH_MARKER_PREFIX)[2]) for marker in markers),
        default=0,
    )


def _get_slot_path(path: str, version: int) -> str:
    return f"{path}/{SLOTS[version % len(SLOTS)]}"
