"""Merging the batch folders of a growing table while others read it and append to it.

A streaming job leaves one ``batch-<id>`` or ``batch=<id>`` folder for each
micro-batch. ``merge_batches`` writes what they hold into a segment of few large
files, and then publishes a manifest that names the segments and the last batch
in them. Readers take the segments of the newest manifest and the batches after
it. As a manifest appears at once and nothing is deleted, a reader sees each row
once before, during and after a merge, and a merge that fails leaves only an
unnamed segment behind. Batches are numbered in order, so rows appended during
a merge come after it.

Replaced folders stay for those who still read them. They may be deleted by
hand as soon as no reader or changelog history needs them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from .tables import filesystem, path_exists

_BATCH = re.compile(r"batch[-=](\d+)")
# Folders with a leading underscore are hidden from readers that list the table themselves.
_SEGMENTS, _MANIFESTS = "_segments", "_segments/manifests"


@dataclass
class Manifest:
    """What is merged: all batches up to number ``last``, in ``segments`` of ``[folder, bytes]``, oldest first."""

    number: int = 0
    last: int = -1
    segments: list = field(default_factory=list)


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = filesystem(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def newest_manifest(spark: SparkSession, root: str) -> Manifest:
    """The manifest that readers follow now; an empty one before the first merge."""
    numbers = [int(name) for name in _names(spark, f"{root}/{_MANIFESTS}") if name.isdigit()]
    if not numbers:
        return Manifest()
    fs, path = filesystem(spark, f"{root}/{_MANIFESTS}/{max(numbers)}")
    stream = fs.open(path)
    try:
        return Manifest(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _publish(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Make ``manifest`` the newest one, all at once; fails if another merge came first."""
    jvm = spark.sparkContext._jvm
    fs, draft = filesystem(spark, f"{root}/{_MANIFESTS}/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(vars(manifest)).encode()))
    stream.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{root}/{_MANIFESTS}/{manifest.number}")
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), fs.makeQualified(target), options)


def batches_after(spark: SparkSession, root: str, last: int) -> dict[int, str]:
    """The batch folders with a number above ``last``, in order."""
    found = {int(match[1]): f"{root}/{name}" for name in _names(spark, root) if (match := _BATCH.fullmatch(name))}
    return {number: found[number] for number in sorted(found) if number > last}


def segment_folders(root: str, manifest: Manifest) -> list[str]:
    return [f"{root}/{_SEGMENTS}/{name}" for name, _ in manifest.segments]


def _size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def merge_batches(spark: SparkSession, root: str, merge: Callable[[list[str], list[str], int, str], None],
                  again: Callable[[int, int], bool], before: int | None = None) -> bool:
    """Merge the complete batches since the last merge (below number ``before``); returns whether there was anything to do.

    ``merge(segments, batches, size, path)`` writes what the given folders hold,
    ``size`` bytes in all, to ``path``. Starting from the newest, segments are
    merged once more as long as ``again(their bytes, bytes merged so far)`` holds.
    """
    known = newest_manifest(spark, root)
    new = {n: path for n, path in batches_after(spark, root, known.last).items()
           if (before is None or n < before) and path_exists(spark, f"{path}/_SUCCESS")}
    if not new:
        return False
    size = sum(_size(spark, path) for path in new.values())
    kept = list(known.segments)
    while kept and again(kept[-1][1], size):
        size += kept.pop()[1]
    name = f"upto-{max(new)}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{_SEGMENTS}/{name}"
    merge(segment_folders(root, known)[len(kept):], list(new.values()), size, path)
    _publish(spark, root, Manifest(known.number + 1, max(new), [*kept, [name, _size(spark, path)]]))
    return True
