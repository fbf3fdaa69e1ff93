"""Shared folders and flat files that tasks write and read on any file system."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import work_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder, as an address that every machine can open."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work_dir(spark, name))
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub(r"^file:/+", "file:///", full)


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written as a table in the shared folder and read back: later steps start from there."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create(path: str):
    """A new file open for writing bytes; missing folders are made."""
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(local), recursive=True)
    return system.open_output_stream(local)


def flat(path: str, kind: np.dtype) -> np.ndarray:
    """The numbers of a flat file: memory-mapped on a mounted disk, read once from other stores."""
    system, local = fs.FileSystem.from_uri(path)
    if not system.get_file_info(local).size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(local, kind, "r")
    with system.open_input_file(local) as source:
        return np.frombuffer(source.read_buffer(), kind)


def write_packed(path: str, values: np.ndarray) -> None:
    """Write numbers to a new compressed file."""
    with create(path) as out, pa.CompressedOutputStream(out, "zstd") as packed:
        packed.write(np.ascontiguousarray(values))


def read_packed(path: str, kind: np.dtype) -> np.ndarray:
    """The numbers of a file that ``write_packed`` made."""
    system, local = fs.FileSystem.from_uri(path)
    with system.open_input_stream(local, compression="zstd") as source:
        return np.frombuffer(source.read(), kind)
