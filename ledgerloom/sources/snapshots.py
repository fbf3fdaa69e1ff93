"""Versioned warehouse tables: a load writes new folders, and one small file says which folders count.

Each write of a table goes to a folder of its own, ``<layer>/<table>/load=<id>``. Readers see it once ``publish`` has
added a snapshot, a file that lists the folders of every table; its rename is the only step that changes what readers
find. A load that stops before that leaves the tables, and the keys stored in them, as they were. Folders that no
snapshot names any more are never deleted here: a running query may still read them.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.layers import LAYER_TABLES, table_schema

FOLDER = "_snapshots"
#: Layer of tables that the warehouse layout does not declare, such as saved reports.
REPORTS = "rpt"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and a maker of its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[dict]]]:
    system, path = _file_system(spark, root)
    folder = path(os.path.join(root, FOLDER))
    names = [s.getPath().getName() for s in system.listStatus(folder)] if system.exists(folder) else []
    number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
    if not number:
        return 0, {}
    stream = system.open(path(os.path.join(root, FOLDER, f"{number:09d}.json")))
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return number, json.loads(text)


def snapshot(spark: SparkSession, root: str) -> dict[str, list[dict]]:
    """For each published table, its folders; ``days`` of a folder, if given, are the only deliveries that still count."""
    return _newest(spark, root)[1]


def publish(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> None:
    """Switch readers of ``tables`` to the given folders, all at once; other tables stay as they are.

    One load runs at a time: a second one that publishes the same snapshot number fails.
    """
    number, known = _newest(spark, root)
    system, path = _file_system(spark, root)
    target = path(os.path.join(root, FOLDER, f"{number + 1:09d}.json"))
    draft = path(os.path.join(root, FOLDER, f"draft-{uuid.uuid4().hex}"))
    out = system.create(draft)
    out.write(json.dumps(known | tables, indent=1).encode())
    out.close()
    if system.exists(target) or not system.rename(draft, target):
        raise RuntimeError(f"another load has published {target}")


def _table_folder(root: str, table: str) -> str:
    layer = next((layer for layer, tables in LAYER_TABLES.items() if table in tables), REPORTS)
    return os.path.join(root, layer, table)


def write_version(df: DataFrame, root: str, table: str, partition_by: str | None = None) -> tuple[dict, int]:
    """Write ``df`` to a new folder of ``table`` and return its entry for ``publish`` and the rows written."""
    entry = {"load": f"load={uuid.uuid4().hex[:12]}"}
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(os.path.join(_table_folder(root, table), entry["load"]))
    return entry, int(seen.get["rows"])


def read_version(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The published rows of ``table``, or None if it was never published."""
    entries = snapshot(spark, root).get(table)
    if entries is None:
        return None
    folder = _table_folder(root, table)
    schema = schema or table_schema(table)

    def read(loads: list[str]) -> DataFrame:
        reader = spark.read.option("basePath", folder)
        reader = reader.schema(schema) if schema else reader
        return reader.parquet(*[os.path.join(folder, load) for load in loads]).drop("load")

    whole = [e["load"] for e in entries if not e.get("trimmed")]
    parts = [read(whole)] if whole else []
    for e in entries:
        if e.get("trimmed"):
            parts.append(read([e["load"]]).where(F.col("batch_date").cast("string").isin(e["days"])))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def replace_days(entries: list[dict], new: dict, days: list[str]) -> list[dict]:
    """The folders of a table by delivery after ``days`` are delivered (again) in ``new``: their earlier rows no longer count."""
    out = []
    for e in entries:
        left = [d for d in e["days"] if d not in set(days)]
        if left:
            out.append(e | {"days": left, "trimmed": e.get("trimmed", False) or len(left) < len(e["days"])})
    return [*out, new | {"days": days}]


def store(df: DataFrame, root: str, table: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the whole new content of ``table``, publish it and return the table as stored."""
    spark = df.sparkSession
    entry, _ = write_version(df, root, table, partition_by)
    publish(spark, root, {table: [entry]})
    return read_version(spark, root, table, df.schema).select(df.columns)
