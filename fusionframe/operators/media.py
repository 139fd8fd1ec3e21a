"""Clip catalogue: current entry per path, health status, and the clip and
frame chosen for each metadata line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusionframe.operators.dedupe import latest_per_key
from fusionframe.operators.lines import count_if

UTTERANCE_DIR = "utterance_videos"
CONTEXT_DIR = "context_videos"
PATH_PATTERN = r"^(utterance_videos/(.+)_u\.mp4|context_videos/(.+)_c\.mp4)$"
MP4_BRAND = bytes("ftyp", "ascii")
DEFAULT_FPS = 25.0


def utterance_path(scene) -> F.Column:
    return F.concat(F.lit(UTTERANCE_DIR + "/"), scene, F.lit("_u.mp4"))


def context_path(scene) -> F.Column:
    return F.concat(F.lit(CONTEXT_DIR + "/"), scene, F.lit("_c.mp4"))


def clip_status(column: str = "content") -> F.Column:
    """'empty', 'corrupt' (no 'ftyp' at bytes 4-7), 'no_frames' or 'ok', from a
    clip's bytes. A scanned catalogue has only their ``header``; there, one that
    is missing although the file has a size means 'unreadable'."""
    content = F.col(column)
    unreadable = content.isNull() & (F.col("size_bytes") > 0) & F.lit(column == "header")
    empty = (F.col("size_bytes") == 0) | content.isNull() | (F.octet_length(content) == 0)
    brand = F.substring(content, 5, 4)
    return (
        F.when(unreadable, F.lit("unreadable"))
        .when(empty, F.lit("empty"))
        .when(F.coalesce(brand != F.lit(MP4_BRAND), F.lit(True)), F.lit("corrupt"))
        .when(F.col("n_frames") == 0, F.lit("no_frames"))
        .otherwise(F.lit("ok"))
    )


def current_clips(clips: DataFrame) -> DataFrame:
    """Latest catalogue entry per path (latest modified_at, ties to larger
    clip_id), with its health ``status`` and an ``empty`` flag.

    The status is computed before the shuffle, so clip bytes never leave the
    scan stage.
    """
    leading = "header" if "header" in clips.columns else "content"
    flagged = clips.withColumn("status", clip_status(leading)).withColumn(
        "empty", F.col("status") == "empty"
    ).drop("content", "header")
    return latest_per_key(flagged, ["path"], ("modified_at", "clip_id"))


def catalog(clips: DataFrame) -> DataFrame:
    """The media catalogue: scene and kind from the file naming rule and a
    health status; paths that do not follow the rule get null scene and kind."""
    cur = current_clips(clips)
    p = F.col("path")
    u_scene = F.regexp_extract(p, PATH_PATTERN, 2)
    c_scene = F.regexp_extract(p, PATH_PATTERN, 3)
    matched = p.rlike(PATH_PATTERN)
    return (
        cur.withColumn("scene", F.when(matched & (u_scene != ""), u_scene).when(matched, c_scene))
        .withColumn("kind", F.when(matched & (u_scene != ""), F.lit("utterance")).when(matched, F.lit("context")))
    )


def usable_clips(clips: DataFrame) -> DataFrame:
    """Current non-empty catalogue entries (corrupt ones still count)."""
    return current_clips(clips).filter(~F.col("empty"))


def health_report(clips: DataFrame) -> DataFrame:
    cat = catalog(clips)
    s = F.col("status")
    fps_default = F.col("fps").isNull() | (F.col("fps") == 0)
    resample = (F.col("sample_rate") != 16000) | (F.col("channels") != 1)
    return cat.groupBy(F.col("kind")).agg(
        F.count("*").alias("clips"),
        count_if(s == "empty").alias("empty"),
        count_if(s == "corrupt").alias("corrupt"),
        count_if(s == "no_frames").alias("no_frames"),
        count_if(s == "ok").alias("ok"),
        count_if(fps_default).alias("fps_default"),
        count_if(resample).alias("needs_resample"),
        (F.coalesce(F.sum(F.when(s == "ok", F.col("duration_s"))), F.lit(0.0)) / 3600.0).alias("hours"),
    )


def resolve(lines: DataFrame, clips: DataFrame, extra=()) -> DataFrame:
    """Each line with its scene's clip: the utterance clip, else the context
    clip, else none. Context lines also get the utterance clip.

    Joins are on paths only, so clip bytes never enter a shuffle. ``extra``
    names clip columns to carry (prefixed with ``clip_``).
    """
    usable = usable_clips(clips)
    cols = ["path", *extra]
    u = usable.select(*[F.col(c).alias(f"u_{c}") for c in cols])
    c = usable.select(*[F.col(c).alias(f"c_{c}") for c in cols])
    joined = (
        lines.withColumn("_upath", utterance_path(F.col("scene")))
        .withColumn("_cpath", context_path(F.col("scene")))
        .join(u, F.col("_upath") == F.col("u_path"), "left")
        .join(c, F.col("_cpath") == F.col("c_path"), "left")
    )
    has_u = F.col("u_path").isNotNull()
    has_c = F.col("c_path").isNotNull()
    out = joined.withColumn("path", F.when(has_u, F.col("u_path")).otherwise(F.col("c_path"))).withColumn(
        "source", F.when(has_u, F.lit("utterance")).when(has_c, F.lit("context")).otherwise(F.lit("none"))
    )
    for e in extra:
        out = out.withColumn(f"clip_{e}", F.when(has_u, F.col(f"u_{e}")).otherwise(F.col(f"c_{e}")))
    drop = ["_upath", "_cpath", *[f"u_{x}" for x in cols], *[f"c_{x}" for x in cols]]
    return out.drop(*drop)


def frame_index(n_frames, fps, seconds) -> F.Column:
    """Frame to sample: floor(min(n-1, max(0, t*fps))) with a time, n div 2
    without one; an fps of 0 or null means 25; null when there are no frames."""
    n = F.col(n_frames) if isinstance(n_frames, str) else n_frames
    f = F.col(fps) if isinstance(fps, str) else fps
    t = F.col(seconds) if isinstance(seconds, str) else seconds
    rate = F.when(f.isNull() | (f == 0) | F.isnan(f), F.lit(DEFAULT_FPS)).otherwise(f)
    # A NaN time selects the first frame, as the unguarded clamp of OpenCV does.
    t = F.when(F.isnan(t), F.lit(0.0)).otherwise(t)
    at_time = F.floor(F.least(n - 1, F.greatest(F.lit(0.0), t * rate)))
    idx = F.when(t.isNotNull(), at_time).otherwise(F.floor(n / 2))
    return F.when(n.isNull() | (n <= 0), F.lit(None)).otherwise(idx).cast("int")
