"""File sources and sinks: CSV, JSON lines, spreadsheet workbooks, JDBC tables and object listings."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep values exactly: doubled quotes inside quoted fields, padding kept,
# null written as an empty unquoted field and empty text as "".
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered UTF-8 CSV under ``path`` (a folder of part files, one per task), overwriting by default."""
    df.write.mode(mode).options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


# Marker for a quoted empty field while reading. The CSV reader turns both an empty unquoted
# field and "" into null unless the two are told apart; the marker keeps "" as empty text.
_EMPTY_MARK = "\u0001"


def read_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Headered CSV files with a given schema (types are inferred only when none is given).

    An empty unquoted field reads as null and a quoted empty field ("") as empty text. Where no field holds a line
    break, ``line_breaks=False`` lets large files be split over tasks; otherwise each file is read by one.
    """
    reader = spark.read.options(**_CSV_OPTIONS | {"multiLine": str(line_breaks).lower()}).option("mode", "FAILFAST").option("emptyValue", _EMPTY_MARK)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One UTF-8 JSON object per line; null fields are omitted."""
    df.write.mode(mode).option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Line-delimited JSON with a given schema; absent fields read as null."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_jdbc(
    spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database table read in ``partitions`` parallel ranges of the numeric ``column``.

    Each task issues one range query, so no single connection streams the whole table.
    ``lower``/``upper`` only shape the ranges; rows outside them land in the end ranges.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )


# Spreadsheet workbooks (.xlsx): a zip of XML parts. Cells are parsed on the executors, one
# workbook per task, so a folder of workbooks reads in parallel and nothing passes the driver.

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Number formats that show a date or a time without being spelled out in the workbook.
_DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
# Parts of a spelled-out format that are not date letters: quoted text, escaped characters, colours and locales.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)


def _date_styles(styles: ET.Element) -> set[int]:
    """Numbers of the cell styles that show a date or a time."""
    own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iterfind("m:numFmts/m:numFmt", _NS)}

    def shows_date(fmt: int) -> bool:
        if fmt not in own:
            return fmt in _DATE_FORMATS
        shown = _FORMAT_TEXT.sub("", own[fmt].split(";")[0])
        return "general" not in shown.lower() and re.search(r"[dmyhs]", shown, re.IGNORECASE) is not None

    return {i for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)) if shows_date(int(xf.get("numFmtId", 0)))}


def _date_text(serial: str, from_1904: bool) -> str:
    """A stored day number as text: ``2025-01-31``, with the time if it has one, or the time alone below one day.

    Day numbers count from 1900 (with a 29 February 1900 that never was) or from 1904, as the workbook says.
    """
    seconds = round(float(serial) * 86400)
    days, rest = divmod(seconds, 86400)
    time = str(dt.time(rest // 3600, rest // 60 % 60, rest % 60))
    if days < 1 and not from_1904:
        return time if days == 0 else serial
    first = dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 31 if days < 60 else 30)
    try:
        day = str(first + dt.timedelta(days=days))
    except OverflowError:
        return serial
    return f"{day} {time}" if rest else day


def _sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Rows of one named sheet as text cells (None for empty cells); [] when the sheet is absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        part = None
        for s in wb.find("m:sheets", _NS):
            if s.get("name") == sheet:
                part = targets[s.get(_REL_NS)]
        if part is None:
            return []
        part = part.lstrip("/")
        part = part if part.startswith("xl/") else f"xl/{part}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        styled = "xl/styles.xml" in z.namelist()
        dates = _date_styles(ET.fromstring(z.read("xl/styles.xml"))) if styled else set()
        properties = wb.find("m:workbookPr", _NS)
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        root = ET.fromstring(z.read(part))
    rows = []
    for r in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in r.findall("m:c", _NS):
            idx = _col_index(c.get("r"))
            kind = c.get("t")
            if kind == "inlineStr":
                cells[idx] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                if v is None:
                    cells[idx] = None
                elif kind == "s":
                    cells[idx] = shared[int(v.text)]
                elif kind in (None, "n") and v.text and int(c.get("s", 0)) in dates:
                    cells[idx] = _date_text(v.text, from_1904)
                else:
                    cells[idx] = v.text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, sheet: str, schema: T.StructType) -> DataFrame:
    """One named sheet from every ``.xlsx`` workbook under ``path`` as one table with ``schema``.

    The sheet's first row names the columns; values are cast from text to the schema's types
    (an unreadable value becomes null). Workbooks store dates as numbers; a cell whose style shows a date or time
    reads as that date or time. Workbooks without the sheet add no rows.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
        .load(path).select("path", "content")
    )
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = _sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [h if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                out = {n: [(r[pos[n]] if n in pos and pos[n] < len(r) else None) for r in rows[1:]] for n in names}
                yield pd.DataFrame(out, columns=names)

    text = files.mapInPandas(parse, text_schema)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def prefix_listing(objects: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Objects of ``bucket`` whose key starts with ``prefix`` (case-sensitive), folder markers skipped.

    Columns: relative_path (key without the prefix), size_bytes, last_modified and file_count,
    the number of listed objects, on every row (a one-row count joined by broadcast).
    """
    under = objects.where(
        (F.col("bucket") == bucket)
        & F.col("object_key").startswith(prefix)
        & ~F.col("object_key").endswith("/")
    ).select(
        F.expr(f"substring(object_key, {len(prefix) + 1})").alias("relative_path"), "size_bytes", "last_modified"
    )
    count = under.agg(F.count(F.lit(1)).alias("file_count"))
    return under.crossJoin(F.broadcast(count))


def scan_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Files under ``root/prefix`` read as binary, with prefix-relative paths and a file count."""
    base = root.rstrip("/") + "/" + prefix.strip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.regexp_extract(F.col("path"), r"^.*?" + re.escape(prefix.strip("/")) + r"/(.*)$", 1)
    listed = files.select(rel.alias("relative_path"), F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("last_modified"), "content")
    count = listed.agg(F.count(F.lit(1)).alias("file_count"))
    return listed.crossJoin(F.broadcast(count))
