"""Media folders: the clip catalogue built from the files themselves.

Clips live in two folders of a data folder, ``utterance_videos/<scene>_u.mp4``
and ``context_videos/<scene>_c.mp4``. ``scan_media`` lists both with Spark's
``binaryFile`` source without reading any file (the ``content`` column is
pruned from the scan), then, in the tasks, reads only the leading bytes of each
file and asks an optional prober for its media facts. The result has the
catalogue columns the media operators use (``clip_id, path, size_bytes,
header, modified_at`` and the facts), with ``path`` relative to the data
folder, as the naming rule expects, and ``file`` the full location. It has no
``content``: decoders of scanned clips open the file.

Clips may lie on local disks, shared mounts or a remote store that pyarrow's
file systems know; one that cannot be opened has a null ``header`` and the
status 'unreadable'. Spark's file listing skips names starting with ``_`` or ``.``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fusionframe.session import ship_package, spread

MEDIA_DIRS = ("utterance_videos", "context_videos")
HEADER_BYTES = 16
FACTS = ("duration_s", "fps", "n_frames", "sample_rate", "channels")

Prober = Callable[[str], dict]
"""(local file path, or URI of a remote file) -> media facts: any of duration_s, fps, n_frames,
sample_rate, channels; missing facts are null."""

_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("header", T.BinaryType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("fps", T.DoubleType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
])

_ARROW = pa.schema([("file", pa.string()), ("header", pa.binary()), ("duration_s", pa.float64()),
                    ("fps", pa.float64()), ("n_frames", pa.int32()), ("sample_rate", pa.int32()),
                    ("channels", pa.int32())])


def local_path(uri: str) -> str:
    """A ``file:`` URI (or a plain path) as a path the task can open."""
    u = urlparse(uri)
    return unquote(u.path) if u.scheme in ("", "file") else uri


def leading_bytes(path: str) -> bytes | None:
    """The first bytes of a file, given by a local path or a URI; None when it cannot be read."""
    try:
        store, name = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        with store.open_input_file(name) as f:
            return f.read(HEADER_BYTES)
    except (OSError, pa.ArrowException):
        return None


def ffprobe_prober(binary: str = "ffprobe") -> Prober:
    """Prober factory (pass the function itself as ``prober_factory``) that
    asks ffprobe on the executor for duration, frame rate, frame count,
    sample rate and channels. Needs ffprobe on every executor."""
    import subprocess

    def probe(path: str) -> dict:
        out = subprocess.run([binary, "-v", "error", "-show_streams", "-show_format", "-of", "json", path],
                             capture_output=True, check=True).stdout
        info = json.loads(out)
        facts: dict = {}
        fmt = info.get("format", {})
        if fmt.get("duration"):
            facts["duration_s"] = float(fmt["duration"])
        for st in info.get("streams", []):
            if st.get("codec_type") == "video":
                num, _, den = str(st.get("avg_frame_rate", "0/1")).partition("/")
                if float(den or 1) != 0:
                    facts["fps"] = float(num) / float(den or 1)
                if st.get("nb_frames"):
                    facts["n_frames"] = int(st["nb_frames"])
            elif st.get("codec_type") == "audio":
                facts["sample_rate"] = int(st.get("sample_rate", 0)) or None
                facts["channels"] = st.get("channels")
        return facts

    return probe


def _listing(spark: SparkSession, data_dir: str, folder: str, glob: str) -> DataFrame | None:
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(os.path.join(data_dir, folder))
    except AnalysisException:
        return None
    return files.select(
        F.col("path").alias("file"),
        F.concat(F.lit(folder + "/"), F.element_at(F.split("path", "/"), -1)).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def scan_media(spark: SparkSession, data_dir: str, prober_factory: Callable[[], Prober] | None = None,
               glob: str = "*.mp4") -> DataFrame:
    """The clip catalogue of the media folders under ``data_dir``."""
    ship_package(spark)
    parts = [p for p in (_listing(spark, data_dir, d, glob) for d in MEDIA_DIRS) if p is not None]
    if not parts:
        raise ValueError(f"no media folders under {data_dir}")
    listed = parts[0]
    for p in parts[1:]:
        listed = listed.unionByName(p)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prober = prober_factory() if prober_factory is not None else None
        for b in batches:
            out: dict[str, list] = {f.name: [] for f in _ARROW}
            for uri in b.column("file").to_pylist():
                path = local_path(uri)
                head = leading_bytes(path)
                facts = {}
                if prober is not None and head:
                    try:
                        facts = prober(path) or {}
                    except Exception:
                        facts = {}
                out["file"].append(uri)
                out["header"].append(head)
                for k in FACTS:
                    out[k].append(facts.get(k))
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW)

    # Only file names travel to the probing tasks; each file is opened once.
    facts = spread(listed.select("file")).mapInArrow(probe, _SCHEMA)
    out = listed.join(facts, "file")
    return out.select(
        F.xxhash64("path").alias("clip_id"), "path", "file", "size_bytes", "header", "modified_at",
        *[F.col(c) for c in FACTS],
    )
