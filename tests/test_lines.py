"""Line cleaning jobs against their SQL statements, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from fusionframe.operators.lines import utterance_context
from fusionframe.plans import lines

CASES = [
    (lines.with_scene, lines.SCENES_BY_BOTH_RULES_SQL),
    (lines.filter_utterances, lines.UTTERANCE_LINES_SQL),
    (lines.with_label, lines.CLEAN_LABELS_SQL),
    (lines.with_end_seconds, lines.END_SECONDS_PER_LINE_SQL),
    (lines.with_transcript, lines.TRANSCRIPTS_SQL),
    (lines.ingest_dialogue_lines, lines.CLEAN_LINES_SQL),
    (lines.label_corrections_audit, lines.LABEL_CORRECTIONS_SQL),
    (lines.duplicate_keys_report, lines.DUPLICATE_KEYS_SQL),
    (lines.end_time_parse_report, lines.END_TIME_REPORT_SQL),
    (lines.sarcasm_rate_by_speaker, lines.SARCASM_RATE_SQL),
    (lines.utterance_context_text, lines.UTTERANCE_CONTEXT_SQL),
    (lines.select_keys, lines.SELECTED_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_line_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_context_marks_may_overlap(spark):
    rows = [("a_c_u", "a_c"), ("a_u", "a"), ("a_c_c_1", "a"), ("a_c_2", "a"), ("_c_3", "")]
    clean = spark.createDataFrame([(k, s, k.endswith("_u"), f"text of {k}") for k, s in rows], "key string, scene string, is_utterance boolean, sentence string")
    got = {r.key: (r.turns, r.context) for r in utterance_context(clean).collect()}
    assert got == {"a_c_u": (1, "text of a_c_c_1"), "a_u": (3, "text of a_c_2\ntext of a_c_c_1\ntext of a_c_u")}
