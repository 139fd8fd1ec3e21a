"""Spans of made-up secrets against a plain scan; copied examples against owner-specific strings."""

import hashlib
import re

from fusionframe.llm.ownership import mask_secrets, secret_spans

ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    text, out = text or "", []
    out += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    out += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [sum(x[1] == k for x in out) for k in range(3)], hashlib.sha256(",".join(x[2] for x in sorted(out)).encode()).hexdigest()


def test_spans_and_owners(spark):
    # All secrets below are made up for this test.
    live, example = "Zx81kQ0pLw93TtYb7Vn2", "ExampleKey0123456789abc"
    texts = [
        f"é token = '0123456789abcdef0123' and {live}", f"PASSWORD:short secret=abcdefghijkl toKen: x api_key='{'A' * 30}'", None, "", f"AKIA{'Z9' * 8} AKIA123 {example}",
        f"{example} passſwd = abcdefghijklmnop", f"{example}", "password=token=abcdefghijklmnopq", "f" * 1_000_000, f"\U0001f511 apiKey : \"{'b' * 12}\"",
    ]
    docs = spark.createDataFrame([(k % 9, t, f"s{k}" if k != 3 else None, "x") for k, t in enumerate(texts)], "doc_id long, text string, source string, found string")
    got = secret_spans(docs).collect()
    want = sorted((k % 9, *plain(t)[0], plain(t)[1]) for k, t in enumerate(texts))
    assert sorted(tuple(r)[:5] for r in got) == want
    spans = " ".join(r.spans for r in got)
    assert spans.count("random") == 1 and f"random:{texts[0].index(live)}:" in spans
    assert secret_spans(docs.limit(0)).collect() == []
    masked = {r.source: r.text for r in mask_secrets(docs).collect()}
    assert masked["s0"] == "é [secret]' and [secret]" and masked["s2"] is None and masked["s6"] == example and len(masked) == len(texts)


def test_example_copied_within_one_source(spark):
    # Both strings are made up for this test.
    live, example = "Qm47rTz0LkV8sWd2Yx5B", "SampleKey9876543210xyz"
    texts = [f"page {k} shows {example}" for k in range(40)] + [f"set {live} here", f"and {live} there"]
    docs = spark.createDataFrame([(k, t, "wiki") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id: r.n_live for r in secret_spans(docs).collect()} == {k: int(k >= 40) for k in range(42)}
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked == dict(enumerate([*texts[:40], "set [secret] here", "and [secret] there"]))
