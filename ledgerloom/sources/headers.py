"""A folder of CSV files whose headers differ: columns are matched by name, each file by its own header."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.files import read_csv
from ledgerloom.sources.snapshots import store

REPORT = "file string, loaded boolean, missing array<string>, repeated array<string>, unexpected array<string>"


def canonical(name: str) -> str:
    """A column name as it is compared: without case, white space and underscores."""
    return re.sub(r"[\s_]+", "", name).lower()


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``header`` (the first record's fields) of every file below ``folder``; tasks read no more than that."""

    def first_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            headers = []
            for path in batch["path"]:
                system, local = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
                with system.open_input_file(local) as raw:
                    headers.append(next(csv.reader(io.TextIOWrapper(raw, "utf-8-sig", newline="")), []))
            yield pd.DataFrame({"path": batch["path"], "header": headers})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return files.mapInPandas(first_records, "path string, header array<string>")


def load_files_by_header(
    spark: SparkSession, folder: str, schema: T.StructType, required: Sequence[str], root: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Load the files below ``folder`` into ``table`` under ``root``; return the table and the report of files, as stored.

    A file that lacks a ``required`` column, or has a column of ``schema`` twice, loads nothing. Other missing columns
    are null; unexpected ones are reported and not loaded. The report is kept as table ``<table>_files``; files without a
    single byte do not appear in it. Files with equal headers are read together.
    """
    wanted = {canonical(f.name): f for f in schema}
    report, groups = [], defaultdict(list)
    for path, header in file_headers(spark, folder).collect():
        names = [canonical(h) for h in header]
        missing = [f.name for name, f in wanted.items() if name not in names]
        repeated = [f.name for name, f in wanted.items() if names.count(name) > 1]
        loaded = not repeated and not set(missing) & set(required)
        report.append((path, loaded, missing, repeated, [h for h, n in zip(header, names, strict=True) if n not in wanted]))
        if loaded:
            groups[tuple(names)].append(path)

    def read(names: tuple[str, ...], paths: list[str]) -> DataFrame:
        fields = [wanted.get(n) or T.StructField(f"unexpected {i}", T.StringType()) for i, n in enumerate(names)]
        rows = read_csv(spark, paths, T.StructType(fields))
        return rows.select([F.col(f.name) if canonical(f.name) in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    parts = [read(names, paths) for names, paths in groups.items()] or [spark.createDataFrame([], schema)]
    files = store(spark.createDataFrame(report, REPORT), root, f"{table}_files")
    return store(reduce(DataFrame.unionByName, parts), root, table), files
