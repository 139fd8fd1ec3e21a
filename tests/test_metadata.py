"""Metadata CSV reader and writer, checked against pandas' CSV reader."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import pandas as pd
import pytest

from fusionframe.operators import lines as L
from fusionframe.plans import lines as plans
from fusionframe.sources import metadata as M

# Made up for the test: padded header names, both label spellings, an extra
# column, doubled quotes, a line break inside quotes, CRLF line ends, the
# missing-value words pandas knows, a quoted empty cell and a quoted comma.
ODD_CSV = (
    " KEY ,SENTENCE , END_TIME,Sarcasm,sarcasm,SPEAKER,SHOW,Extra\r\n"
    '1_1_u,"He said ""hi""",0:06,1,0,A,FRIENDS,x\r\n'
    '1_1_c_00,"line one\r\nline two",1:02:03,,1,B,FRIENDS,\r\n'
    "1_2_u,NA,  5 ,1.0,,None,BBT,null\r\n"
    '1_3_u,"",abc, 1 ,1,"",BBT,"a,b"\r\n'
    "1_4_u,  padded  ,,NaN,0,#N/A,,-nan\r\n"
    ",no key,1:75,0,,C,BBT,<NA>\r\n"
)


def write_file(text: str, name: str = "meta.csv") -> str:
    folder = tempfile.mkdtemp(prefix="metadata-")
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)
    return folder


def line_ends(v):
    """CSV parsers differ in how they return a line break inside quotes."""
    return v.replace("\r\n", "\n").replace("\r", "\n") if isinstance(v, str) else v


def pandas_layout(files: list[str]) -> list[tuple]:
    """The reader's columns, built from pandas' reading of the same files."""
    frames = [pd.read_csv(f, dtype=str) for f in files]
    p = pd.concat(frames, ignore_index=True)
    p.columns = [c.strip() for c in p.columns]
    label = "Sarcasm" if "Sarcasm" in p.columns else "sarcasm" if "sarcasm" in p.columns else None
    cols = [p[h] if h in p.columns else pd.Series([None] * len(p)) for h in M.HEADER_TO_COLUMN]
    cols.append(p[label] if label else pd.Series([None] * len(p)))
    rows = []
    for vals in zip(*cols):
        rows.append(tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else line_ends(v)
                          for v in vals))
    return sorted(rows, key=repr)


def spark_layout(df) -> list[tuple]:
    return sorted((tuple(line_ends(v) for v in r) for r in df.select(*M.METADATA_COLUMNS).collect()), key=repr)


def test_reader_matches_pandas_on_odd_cells(spark):
    folder = write_file(ODD_CSV)
    df = M.read_metadata(spark, folder)
    assert df.columns == M.METADATA_COLUMNS + ["Extra"]
    assert spark_layout(df) == pandas_layout([os.path.join(folder, "meta.csv")])
    extra = {r["key"]: r["Extra"] for r in df.collect()}
    assert extra["1_3_u"] == "a,b" and extra["1_2_u"] is None


def test_label_column_is_chosen_per_file(spark):
    upper = M.read_metadata(spark, write_file(ODD_CSV))
    assert {r["key"]: r["sarcasm"] for r in upper.collect()}["1_1_u"] == "1"
    lower = M.read_metadata(spark, write_file("KEY,sarcasm\n1_1_u,1\n1_2_u,\n"))
    assert sorted((r["key"], r["sarcasm"]) for r in lower.collect()) == [("1_1_u", "1"), ("1_2_u", None)]
    neither = L.metadata_lines(M.read_metadata(spark, write_file("KEY,SENTENCE\n1_1_u,hello\n")))
    assert [(r["key"], r["label"], r["sentence"]) for r in neither.collect()] == [("1_1_u", 0, "hello")]


def test_each_file_of_a_folder_is_read_by_its_own_header(spark):
    folder = write_file("KEY,SENTENCE,Sarcasm\n1_1_u,hello,1\n", "a.csv")
    for name, text in (("b.csv", "sarcasm,Mood, KEY \n0,calm,1_2_u\n"), ("c.csv", "")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = {r["key"]: (r["sentence"], r["sarcasm"], r["Mood"]) for r in M.read_metadata(spark, folder).collect()}
    assert rows == {"1_1_u": ("hello", "1", None), "1_2_u": (None, "0", "calm")}
    with open(os.path.join(folder, "d.csv"), "w") as f:
        f.write("SENTENCE\nhi\n")
    with pytest.raises(ValueError, match="d.csv"):
        M.read_metadata(spark, folder)


def test_missing_key_header_is_an_error(spark):
    with pytest.raises(ValueError):
        M.read_metadata(spark, write_file("SENTENCE,END_TIME\nhi,1\n"))


def test_derived_columns_follow_the_line_rules(spark):
    rows = {r["key"]: r for r in L.metadata_lines(M.read_metadata(spark, write_file(ODD_CSV))).collect()}
    assert rows["1_1_u"]["scene"] == "1_1" and rows["1_1_u"]["is_utterance"]
    assert rows["1_1_c_00"]["scene"] == "1_1" and not rows["1_1_c_00"]["is_utterance"]
    assert rows["1_1_c_00"]["end_seconds"] == 3723.0
    assert rows["1_2_u"]["sentence"] == "" and rows["1_2_u"]["blank"] and rows["1_2_u"]["label"] == 1
    assert rows["1_2_u"]["end_seconds"] == 5.0
    assert rows["1_3_u"]["label"] == 1 and rows["1_3_u"]["end_seconds"] is None
    assert rows["1_4_u"]["label"] == 0 and rows["1_4_u"]["end_seconds"] is None
    assert rows[None]["scene"] is None and not rows[None]["is_utterance"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_export_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = plans.clean_table(spark, data_dir)
    folder = os.path.join(tempfile.mkdtemp(prefix="metadata-"), "out")
    M.write_metadata(clean, folder, end_time="end_seconds")
    files = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    back = M.read_metadata(spark, folder)
    assert spark_layout(back) == pandas_layout(files)
    # Against the source: keys, labels, end seconds, speakers and shows come
    # back unchanged; sentences too, up to line ends and missing-value words.
    derived = {r["key"]: r for r in L.metadata_lines(back).collect()}
    source = {r["key"]: r for r in clean.collect()}
    assert derived.keys() == source.keys()
    for k, s in source.items():
        d = derived[k]
        assert d["label"] == s["label"] and d["end_seconds"] == s["end_seconds"]
        assert d["is_utterance"] == s["is_utterance"] and d["scene"] == s["scene"]
        expected = s["sentence"] if s["sentence"] not in M.PANDAS_NA_VALUES else ""
        assert line_ends(d["sentence"]) == line_ends(expected)
        for c in ("speaker", "show"):
            assert d[c] == (None if s[c] in M.PANDAS_NA_VALUES else s[c])


def test_registered_export_reads_back_every_clean_line(spark, small_dir):
    out = plans.export_metadata_csv(spark, small_dir)
    assert out.columns == L.METADATA_LINE_COLUMNS
    assert out.count() == plans.clean_table(spark, small_dir).count()


def test_file_names_with_odd_characters(spark):
    names = ("part one.csv", "50%.csv", "50%25.csv", "a[1].csv", "b{2}.csv", "plain.csv")
    folder = write_file("KEY,SENTENCE\n0,plain.csv\n", "plain.csv")
    for k, name in enumerate(names[:-1], 1):
        with open(os.path.join(folder, name), "w") as f:
            f.write(f"KEY,SENTENCE,Extra{k % 2}\n{k},{name},x\n")
    assert sorted(r.sentence for r in M.read_metadata(spark, folder).collect()) == sorted(names)
