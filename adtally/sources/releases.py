"""Tables that change in one step.

A *release* is a set of tables that belong together. Its rows lie in folders that are written
once and never changed:

* ``<root>/data/<id>/<table>/`` – Parquet files of one table, or of a part of it;
* ``<root>/releases/<number>.json`` – a few lines that name the folders of each table.

The small file is written last, when all rows are in place, so readers see either the release
before or the new one, with all its tables. A job that stops earlier changes nothing. Who has opened
a release can read it to its end: later ones leave its folders alone. Expire the folders that
:func:`unused_paths` lists when no reader needs them any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.sources.sinks import remove_own_folder


class ReleaseConflict(RuntimeError):
    """Another job published a release since this one read the tables that it builds on."""


@dataclass(frozen=True)
class Release:
    root: str
    number: int = 0
    # For each table its schema, as JSON, and the folders that hold its rows, below the root.
    tables: dict[str, tuple[str, list[str]]] = field(default_factory=dict)
    # What the publishing job wants to remember, such as what was merged.
    notes: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.tables:
            raise KeyError(f"no table {table!r} in release {self.number} of {self.root}")
        schema, folders = self.tables[table]
        paths = [f"{self.root}/{folder}" for folder in folders]
        return spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*paths)


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, folder = _file_system(spark, f"{root}/releases")
    if not fs.exists(folder):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))


def _load(spark: SparkSession, root: str, number: int) -> Release | None:
    fs, path = _file_system(spark, f"{root}/releases/{number:012d}.json")
    stream = fs.open(path)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    try:
        found = json.loads(text)
    except json.JSONDecodeError:  # the job stopped, or is still writing
        return None
    return Release(root, number, {name: tuple(table) for name, table in found["tables"].items()}, found["notes"])


def current_release(spark: SparkSession, root: str) -> Release:
    """The latest release; one without tables, number 0, before the first."""
    root = root.rstrip("/")
    for number in reversed(_numbers(spark, root)):
        release = _load(spark, root, number)
        if release:
            return release
    return Release(root)


def read_released(spark: SparkSession, root: str, table: str = "table") -> DataFrame:
    """A table of the latest release."""
    return current_release(spark, root).read(spark, table)


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    added: Mapping[str, DataFrame] | None = None,
    base: Release | None = None,
    notes: dict | None = None,
    divided_by: Mapping[str, str] | None = None,
) -> Release:
    """Write ``tables`` and make them the current release.

    With ``base``, the release that the new rows were computed from, its other tables stay, and
    the rows of ``added`` join those it has. Two jobs that build on the same release cannot both
    succeed: the later one fails with :class:`ReleaseConflict` and changes nothing. Without ``base``
    the release holds ``tables`` alone and replaces whatever was there.

    ``divided_by`` names, for a table, the column whose values get folders of their own.
    """
    root = root.rstrip("/")
    folder = f"data/{uuid.uuid4().hex}"
    contents = dict(base.tables) if base else {}
    try:
        for name, df in {**tables, **(added or {})}.items():
            writer = df.write
            if name in (divided_by or {}):
                writer = writer.partitionBy(divided_by[name])
            writer.parquet(f"{root}/{folder}/{name}")
            before = contents.get(name, (None, []))[1] if name in (added or {}) else []
            contents[name] = (df.schema.json(), [*before, f"{folder}/{name}"])
        _fail_if_changed(spark, root, base)
    except BaseException:
        remove_own_folder(spark, f"{root}/{folder}")
        raise
    return _commit(spark, Release(root, 0, contents, notes or {}), base)


def _fail_if_changed(spark: SparkSession, root: str, base: Release | None) -> None:
    if base and current_release(spark, root).number != base.number:
        raise ReleaseConflict(f"{root} has changed since release {base.number}")


def _commit(spark: SparkSession, release: Release, base: Release | None) -> Release:
    text = json.dumps({"tables": release.tables, "notes": release.notes})
    while True:
        _fail_if_changed(spark, release.root, base)
        number = max(_numbers(spark, release.root), default=0) + 1
        fs, path = _file_system(spark, f"{release.root}/releases/{number:012d}.json")
        try:
            stream = fs.create(path, False)  # fails if another job took the number
        except Py4JJavaError:
            if not fs.exists(path):
                raise
            continue
        stream.write(bytearray(text.encode()))
        stream.close()
        return Release(release.root, number, release.tables, release.notes)


def unused_paths(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """What only releases before the last ``keep`` need, for a clean-up job to remove.

    Choose ``keep`` so that no report still reads an older release. Rows that a running job writes
    belong to no release yet: list the paths while no job publishes.
    """
    root = root.rstrip("/")
    numbers = _numbers(spark, root)
    last = [release for number in numbers[-keep:] if (release := _load(spark, root, number))]
    used = {folder.split("/")[1] for release in last for _, folders in release.tables.values() for folder in folders}
    fs, data = _file_system(spark, f"{root}/data")
    names = [status.getPath().getName() for status in fs.listStatus(data)] if fs.exists(data) else []
    old = [f"{root}/releases/{number:012d}.json" for number in numbers[:-keep]]
    return [*old, *sorted(f"{root}/data/{name}" for name in names if name not in used)]
