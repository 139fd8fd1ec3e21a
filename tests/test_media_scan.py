"""The clip catalogue built from media folders that the test writes."""

from __future__ import annotations

import os
import sys
import tempfile

from pyspark import cloudpickle

from fusionframe.operators import media as M
from fusionframe.sources.media import HEADER_BYTES, leading_bytes, scan_media

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made up for the test: an MP4-like header, a file without one, and an empty file.
GOOD = b"\x00\x00\x00\x18ftypisom" + b"\x00" * 40
CORRUPT = b"this is not a video file at all"


def fact_prober():
    """Stand-in prober: facts from the file size."""
    return lambda path: {"duration_s": os.path.getsize(path) / 10.0, "fps": 25.0, "n_frames": 12,
                         "sample_rate": 16000, "channels": 1}


def write_tree() -> str:
    root = tempfile.mkdtemp(prefix="media-")
    files = {
        "utterance_videos/1_10_u.mp4": GOOD,
        "context_videos/1_10_c.mp4": CORRUPT,
        "context_videos/1_20_c.mp4": GOOD,
        "utterance_videos/1_30_u.mp4": b"",
        "utterance_videos/notes.txt": b"not a clip",
        "utterance_videos/_draft_u.mp4": GOOD,
    }
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    return root


def test_scan_media_builds_the_catalogue(spark):
    root = write_tree()
    scanned = scan_media(spark, root, fact_prober)
    rows = {r["path"]: r for r in scanned.collect()}
    # Only .mp4 names are listed; names starting with '_' are skipped by Spark.
    assert {"utterance_videos/1_10_u.mp4", "context_videos/1_10_c.mp4", "context_videos/1_20_c.mp4"} <= set(rows)
    assert "utterance_videos/notes.txt" not in rows and "utterance_videos/_draft_u.mp4" not in rows
    good = rows["utterance_videos/1_10_u.mp4"]
    assert "content" not in scanned.columns and bytes(good["header"]) == GOOD[:HEADER_BYTES] and good["size_bytes"] == len(GOOD)
    assert good["file"].endswith("utterance_videos/1_10_u.mp4")
    assert (good["n_frames"], good["sample_rate"], good["duration_s"]) == (12, 16000, len(GOOD) / 10.0)
    assert len({r["clip_id"] for r in rows.values()}) == len(rows)

    cat = {r["path"]: r for r in M.catalog(scanned).collect()}
    assert (cat["utterance_videos/1_10_u.mp4"]["scene"], cat["utterance_videos/1_10_u.mp4"]["kind"]) == ("1_10", "utterance")
    assert cat["utterance_videos/1_10_u.mp4"]["status"] == "ok"
    assert cat["context_videos/1_10_c.mp4"]["status"] == "corrupt"
    if "utterance_videos/1_30_u.mp4" in cat:
        assert cat["utterance_videos/1_30_u.mp4"]["status"] == "empty"


def test_scan_media_without_a_prober_or_a_folder(spark):
    root = tempfile.mkdtemp(prefix="media-")
    os.makedirs(os.path.join(root, "context_videos"))
    with open(os.path.join(root, "context_videos", "2_S01E01_007_c.mp4"), "wb") as f:
        f.write(GOOD)
    rows = scan_media(spark, root).collect()
    assert [r["path"] for r in rows] == ["context_videos/2_S01E01_007_c.mp4"]
    assert rows[0]["n_frames"] is None and bytes(rows[0]["header"]) == GOOD[:HEADER_BYTES]


def test_a_clip_that_cannot_be_opened_is_not_an_empty_one(spark):
    assert leading_bytes("/no/such/clip.mp4") is None and leading_bytes("nostore://host/clip.mp4") is None
    clips = spark.createDataFrame(
        [(1, "utterance_videos/1_10_u.mp4", 99, None), (2, "utterance_videos/1_20_u.mp4", 0, None)],
        "clip_id long, path string, size_bytes long, header binary",
    ).selectExpr("*", "5 AS n_frames", "timestamp'2026-01-01' AS modified_at")
    status = {r["clip_id"]: r["status"] for r in M.current_clips(clips).collect()}
    assert status == {1: "unreadable", 2: "empty"}
