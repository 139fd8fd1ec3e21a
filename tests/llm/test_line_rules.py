"""Counts of the line rules against plain Python, and the verdict on made-up texts."""

import os
import re
from collections import Counter

from fusionframe.llm.line_rules import line_first_quality, line_quality


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    grams = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
    often = Counter(grams)
    hit = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit), len(w) < 50 or 100 * len(hit) > 50 * len(w)


def test_counts_equal_plain_python(spark, tiny_dir, odd_dir):
    for folder in (tiny_dir, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
        got = {r[0]: tuple(r)[1:7] for r in line_first_quality(spark, folder).collect()}
        assert got == {k: plain(t) for k, t in texts.items()}


def test_odd_texts_and_cleaning(spark):
    prose = " ".join(f"word{k}" for k in range(60)) + "."
    rows = [
        (1, None), (2, ""), (3, "\n\n \n"), (4, prose), (5, prose + "\nHome | News | About\nShort\n" + prose), (6, "a\x0bb\x1fc \x85é\r\n|\r\n|"),
        (7, "\n".join(f"Home{k} | News | About | Contact us" for k in range(30))), (8, "x" * 2_500_000), (4, prose),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = line_quality(docs).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted((k, *plain(t)) for k, t in rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[4].kept and not by_id[7].kept and not by_id[1].kept
    assert by_id[5].clean_text == prose
    assert line_quality(docs.limit(0)).collect() == []
