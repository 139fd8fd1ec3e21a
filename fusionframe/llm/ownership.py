"""Secrets in texts, told apart by who owns them.

Base patterns (assigned passwords and keys, cloud access keys, long hex strings)
are always reported. Other strings that look random may be live credentials or
examples that everybody copies. For those, the hashes of all candidates are
counted over the whole corpus by distinct repositories and owners: a string that
only one or two owners have, in a few repositories, is reported as well, a widely
copied one isn't, even if all copies are one owner's. By default a document's
source is its owner, and each document is a repository. Only hashes of candidates
leave the task that read a text.

Spans are in code points, with the end excluded; a span covers the whole match.
A null text is an empty one. Every input row gives one row, repeated ones
included; a row without owner or repository counts for one unnamed owner.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.session import ship_package, written
from fusionframe.sources.tables import read_table

#: Kind, pattern, the group whose length counts, and its least length.
BASE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]{16,}"), 0, 16),
)
#: Long strings that mix digits, capitals and small letters.
RANDOM_LOOKING = re.compile("[A-Za-z0-9_-]{20,}")
KINDS = [kind for kind, *_ in BASE] + ["random"]
#: A candidate that more owners than this have is a copied example.
OWNERS = 2
#: So is one that stands in more repositories than this: an owner's own credential is reused in a few places only.
REPOSITORIES = 10

FOUND_SCHEMA = "row long, {key}, texts array<struct<start:int,end:int,kind:int,hash:string>>, base_sha256 string"


def digest(secret: str) -> str:
    return hashlib.sha256(secret.encode()).hexdigest()[:32]


def find(text: str) -> list[tuple[int, int, int, str]]:
    """Start, end, number of the kind and hash of the secret of all candidates."""
    out = []
    for kind, (_, pattern, group, least) in enumerate(BASE):
        out += [(m.start(), m.end(), kind, digest(m[group])) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = {k for a, b, *_ in out for k in range(a, b)}
    for m in RANDOM_LOOKING.finditer(text):
        word = m[0]
        if m.start() not in taken and m.end() - 1 not in taken and re.search("[0-9].*[0-9]", word) and re.search("[a-z]", word) and re.search("[A-Z]", word):
            out.append((m.start(), m.end(), len(BASE), digest(word)))
    return sorted(out, key=lambda x: (x[0], x[2]))


def listed(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind, _ in spans)


def candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """All candidates of every row of ``docs`` (doc_id, text, owner, repository), written as a table without the texts."""
    ship_package(docs.sparkSession)
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, owner string, repository string"
    names = ["row", "doc_id", "owner", "repository", "texts", "base_sha256"]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("hash", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(text or "") for text in batch.column("text").to_pylist()]
            base = [hashlib.sha256(listed([s for s in x if s[2] < len(BASE)]).encode()).hexdigest() for x in found]
            spans = pa.array([[dict(zip(("start", "end", "kind", "hash"), s)) for s in x] for x in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names[:4]] + [spans, pa.array(base, pa.string())], names)

    wanted = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), "text")
    return written(wanted.mapInArrow(run, FOUND_SCHEMA.format(key=key)), "secret-candidates")


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each candidate hash."""
    each = found.select(F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"), F.explode("texts.hash").alias("hash"))
    pairs = each.groupBy("hash", "owner", "repository").count().groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.sum("count").alias("uses"))
    return pairs.groupBy("hash").agg(F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories"), F.sum("uses").alias("n_uses"))


def _of_kind(kind: int, span: Column) -> Column:
    return span.kind == kind


def secret_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id", owners: int = OWNERS, repositories: int = REPOSITORIES) -> DataFrame:
    """One row per row of ``docs``: counts of the base kinds, their digest, and all reported spans.

    ``found`` lists the reported spans as structs (start, kind, end, copied);
    ``n_live`` counts those that at most ``owners`` owners have in at most
    ``repositories`` repositories, ``n_copied`` the rest.
    """
    held = candidates(docs, owner, repository)
    copied = (F.col("n_owners") > owners) | (F.col("n_repositories") > repositories)
    each = held.select("row", F.explode("texts").alias("t")).select("row", "t.*").join(ownership(held).withColumn("copied", copied), "hash")
    reported = each.where((F.col("kind") < len(BASE)) | ~F.col("copied"))
    by_row = reported.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "copied"))).alias("found"))
    names = F.array(*map(F.lit, KINDS))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("found", lambda x: test(x))).cast("long")

    out = held.drop("owner", "repository", "texts").join(by_row, "row", "left")
    out = out.withColumn("found", F.coalesce("found", F.expr("array()").cast(by_row.schema["found"].dataType)))
    return out.select(
        "doc_id",
        *(count(partial(_of_kind, k)).alias(f"n_{kind}") for k, (kind, *_) in enumerate(BASE)),
        "base_sha256",
        F.array_join(F.transform("found", lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",").alias("spans"),
        count(lambda x: ~x.copied).alias("n_live"),
        count(lambda x: x.copied).alias("n_copied"),
        "found",
    )


def _masked(mask: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                at, kept = 0, []
                for x in sorted(spans or (), key=lambda x: x["start"]):
                    if x["start"] >= at:
                        kept += [text[at : x["start"]], mask]
                    at = max(at, x["end"])
                out.append("".join([*kept, text[at:]]) if kept else text)
            names = [n for n in batch.schema.names if n != "_spans"]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    return run


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``mask``."""
    key = F.concat_ws(":", F.xxhash64("doc_id"), F.xxhash64("text"))
    found = secret_spans(docs.select(key.alias("doc_id"), "text", F.col(owner).alias("owner"), F.col(repository).alias("repository")), "owner", "repository")
    found = found.where(F.size("found") > 0).select(F.col("doc_id").alias("_key"), F.transform("found", lambda x: F.struct(x.start.alias("start"), x.end.alias("end"))).alias("_spans"))
    held = docs.withColumn("_key", key).join(found.dropDuplicates(["_key"]), "_key", "left").select(*docs.columns, "_spans")
    return held.mapInArrow(_masked(mask), docs.schema)


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with owner-specific ones told apart from copied examples."""
    return secret_spans(read_table(spark, data_dir, "documents")).drop("found")
