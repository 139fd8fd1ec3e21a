"""Metadata CSV files: the line table in the layout the per-file scripts keep.

A metadata file has a header row and one row per line: ``KEY`` (required),
``SENTENCE``, ``START_TIME``, ``END_TIME``, ``SPEAKER``, ``SHOW`` and a label
column spelled ``Sarcasm`` or ``sarcasm``. Header names may carry surrounding
spaces. Cells follow the usual CSV rules: fields in double quotes may hold
commas, doubled quotes and line breaks; lines may end in CRLF.

Cells are read as text, and the cell values that pandas' CSV reader treats as
missing by default become null here too, so a file gives the same metadata
whichever tool reads it. The label column is chosen per file, not per row:
``Sarcasm`` when the header has it, else ``sarcasm``, else none (every label
then cleans to 0).

One difference from pandas remains: a line break inside a quoted cell comes
back as a single line feed whatever it was in the file (Spark's CSV parser
normalises CRLF and CR there).

Reading is a plain Spark CSV scan over any number of files. ``multi_line``
(default on) lets quoted cells hold line breaks, which makes each file one
task; files that are known to keep every row on one line can be read with
``multi_line=False`` and are then split like any text file.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that pandas' CSV reader takes as missing by default (pandas 2.x),
# matched exactly, without trimming.
PANDAS_NA_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Header names of the metadata file and the column each becomes.
HEADER_TO_COLUMN = {
    "KEY": "key",
    "SENTENCE": "sentence",
    "START_TIME": "start_time",
    "END_TIME": "end_time",
    "SPEAKER": "speaker",
    "SHOW": "show",
}

# A line with a cell KEY, which every header has.
KEY_CELL = r'(^|,)\s*"?\s*KEY\s*"?\s*(,|$)'

# Label header spellings, in order of preference.
LABEL_HEADERS = ("Sarcasm", "sarcasm")

METADATA_COLUMNS = ["key", "sentence", "start_time", "end_time", "speaker", "show", "sarcasm"]

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
    "mode": "PERMISSIVE",
}


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder (or the one file) by their header names, with
    surrounding spaces removed. Empty files have no header and no rows.

    The header is a file's first line with a cell ``KEY``; one text scan finds
    it in all files, and only such lines leave the tasks.
    """
    location = F.col("_metadata.file_path").alias("file")
    lines = spark.read.text(path).select(location, F.monotonically_increasing_id().alias("line"), "value")
    first = lines.where(F.col("value").rlike(KEY_CELL)).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    headers = {r["file"]: tuple(n.strip() for n in next(csv.reader([r["header"]]))) for r in first.collect()}
    listed = spark.read.format("binaryFile").load(path).where("length > 0").select(location).collect()
    without = sorted(r["file"] for r in listed if r["file"] not in headers)
    if without or not headers:
        raise ValueError(f"metadata header has no KEY column: {without or path}")
    out: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(headers):
        # Spark reports locations as URIs but reads plain paths, in which some characters are patterns.
        plain = re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file))
        out.setdefault(headers[file], []).append(plain)
    return out


def label_header(names: Sequence[str]) -> str | None:
    """The label column of a header: ``Sarcasm`` if present, else ``sarcasm``."""
    for spelling in LABEL_HEADERS:
        if spelling in names:
            return spelling
    return None


def read_metadata(spark: SparkSession, path: str, na_values: tuple[str, ...] = PANDAS_NA_VALUES,
                  multi_line: bool = True) -> DataFrame:
    """Read metadata CSV files into ``key, sentence, start_time, end_time,
    speaker, show, sarcasm`` (all text; absent columns are null), followed by
    any other header columns under their stripped names.

    Cells equal to one of ``na_values`` become null. Each file is read by its
    own header, so files of a folder may order their columns differently or
    lack some. Column positions are fixed by the header, so headers that differ
    only in case (both label spellings) stay distinct.
    """
    parts = [_read_files(spark, files, names, na_values, multi_line) for names, files in files_by_header(spark, path).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_files(spark: SparkSession, files: list[str], names: tuple[str, ...], na_values: tuple[str, ...],
                multi_line: bool) -> DataFrame:
    """Files that share one header."""
    # Every column is read by position under a name of our own, so that no
    # header spelling is renamed or merged by the reader.
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    raw = (spark.read.schema(schema)
           .options(header="true", enforceSchema="true", multiLine=str(multi_line).lower(), **_CSV_OPTIONS)
           .csv(files))
    missing = list(na_values)

    def cell(i: int) -> F.Column:
        c = F.col(f"_c{i}")
        return F.when(c.isin(missing), F.lit(None).cast("string")).otherwise(c) if missing else c

    position = {n: i for i, n in reversed(list(enumerate(names)))}
    label = label_header(names)
    out = []
    for header, column in HEADER_TO_COLUMN.items():
        out.append((cell(position[header]) if header in position else F.lit(None).cast("string")).alias(column))
    out.append((cell(position[label]) if label else F.lit(None).cast("string")).alias("sarcasm"))
    taken = {n.lower() for n in METADATA_COLUMNS} | {h.lower() for h in HEADER_TO_COLUMN} | {h.lower() for h in LABEL_HEADERS}
    for i, n in enumerate(names):
        if n and n.lower() not in taken:
            taken.add(n.lower())
            out.append(cell(i).alias(n))
    return raw.select(*out)


def write_metadata(lines: DataFrame, path: str, key: str = "key", sentence: str = "sentence",
                   end_time: str = "end_time", label: str = "label", speaker: str = "speaker",
                   show: str = "show") -> None:
    """Write lines as a metadata CSV folder with header
    ``KEY,SENTENCE,SPEAKER,SHOW,END_TIME,Sarcasm``.

    Cells holding a comma, quote or line break are quoted, quotes doubled;
    null cells are left empty. ``end_time`` may be text or seconds.
    """
    out = lines.select(
        F.col(key).alias("KEY"), F.col(sentence).alias("SENTENCE"), F.col(speaker).alias("SPEAKER"),
        F.col(show).alias("SHOW"), F.col(end_time).cast("string").alias("END_TIME"),
        F.col(label).cast("string").alias("Sarcasm"),
    )
    out.write.mode("overwrite").options(header="true", quoteAll="false", **_CSV_OPTIONS).csv(path)
