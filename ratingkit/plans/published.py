"""Tables that are replaced while others read them.

Each version has a numbered folder of its own. It counts once its mark is written, which comes
last, so that a job that stops on the way leaves the version before it in use.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from ratingkit.plans import store

_MARK = "_published.json"


def _highest(spark: SparkSession, root: str) -> int:
    number = 0
    while store.path_exists(spark, os.path.join(root, str(number + 1))):
        number += 1
    return number


def in_use(spark: SparkSession, root: str) -> tuple[str, dict] | None:
    """Folder and mark of the latest whole version; None if there is none."""
    for number in range(_highest(spark, root), 0, -1):
        folder = os.path.join(root, str(number))
        mark = store.read_json(spark, os.path.join(folder, _MARK))
        if mark is not None:
            return folder, mark
    return None


def publish(spark: SparkSession, root: str, mark: dict, write: Callable[[str], None]) -> str:
    """Makes what ``write(folder)`` writes the version in use, and returns its folder.

    ``mark`` describes what the version was made from. If the one in use has the same mark,
    nothing is written.
    """
    now = in_use(spark, root)
    if now and now[1] == mark:
        return now[0]
    folder = os.path.join(root, str(_highest(spark, root) + 1))
    write(folder)
    store.write_json(spark, os.path.join(folder, _MARK), mark)
    return folder
