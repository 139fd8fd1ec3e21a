"""The audit against a record by record comparison."""

import hashlib

from fusionframe.llm.merkle import audit


def sha(x):
    return hashlib.sha256(x or b"").hexdigest()


def test_finds_exactly_the_damaged_records(spark):
    rows = [(f"f{f}", k * 700, b"record %d" % (f * k), "x") for f in range(3) for k in range(400)]
    rows += [(None, 5, b"a", "x"), ("f0", None, b"a", "x"), ("odd", 0, None, "x"), ("odd", 9, b"", "x"), ("odd", 10**9, b"far", "x")]
    bad = {("f0", 700): b"changed", ("f1", 399 * 700): None, ("odd", 10**9): b"fa"}  # damage made up for the test
    copy = [(f, o, bad.get((f, o), p), x) for f, o, p, x in rows if (f, o) != ("f2", 7000)] + [("f2", 7001, b"new", "x"), ("new", 3, b"n", "x")]
    kind = "file string, offset long, payload binary, hash string"
    one, other = spark.createDataFrame(rows, kind), spark.createDataFrame(copy, kind)
    got = {(r.file, r.offset): (r.expected, r.found, r.damage) for r in audit(one, other, span=4096, fan_out=4).collect()}
    held = {(f, o): sha(p) for f, o, p, _ in rows if f and o is not None}
    want = {k: (held[k], sha(v), "corrupt") for k, v in bad.items()}
    want |= {("f2", 7000): (held["f2", 7000], None, "missing"), ("f2", 7001): (None, sha(b"new"), "unexpected"), ("new", 3): (None, sha(b"n"), "unexpected")}
    assert got == want
    assert audit(one, one).collect() == [] and audit(one.limit(0), one.limit(0)).collect() == []
    assert {r.damage for r in audit(one, one.limit(0)).collect()} == {"missing"}
