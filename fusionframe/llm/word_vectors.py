"""Document quality from random-indexing word vectors and a small network.

Every word has a fixed sparse random signature, and its vector is the sum of the
signatures that stood near it anywhere in the corpus. Words share a fixed number
of slots by their hash, so the vectors stay a table of a few megabytes however
many words a corpus holds; every task adds up its own texts and the tables are
summed slot by slot. A document is the mean and the spread of its words'
vectors. A network with one hidden layer learns the labels from those numbers,
and a temperature fitted on labelled rows that it hasn't seen turns its output
into probabilities.

Tokens are runs of small letters and digits, of capitals (told apart by length
only) and of punctuation. A null or empty text has no tokens and gets the score
of a document whose numbers are all zero. Repeated rows are scored one by one;
labels that are null or belong to no document aren't used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fusionframe.llm.text import CAPITALS, EXACT, NOT_SPACE, Texts, mixed, pieces, remainder
from fusionframe.session import ship_package
from fusionframe.sources.tables import read_table

SLOTS, WIDTH, NEAR = 16_384, 32, 2
#: Slots of one row of a task's table; rows of equal slots are summed together.
SLOT_BLOCK = 1_024

KINDS = NOT_SPACE.astype(np.uint8)
KINDS[33:48] = KINDS[58:65] = KINDS[91:97] = KINDS[123:127] = 2
KINDS[CAPITALS] = 3


@dataclass(frozen=True)
class Fit:
    """``labelled_rows``: about so many labelled documents at most, drawn by a hash of their id, are brought to one place to fit the network."""

    labelled_rows: int = 40_000
    hidden: int = 32
    epochs: int = 40
    batch: int = 256
    rate: float = 3e-3
    decay: float = 1e-4
    seed: int = 11


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, and per text the number of tokens before it."""
    starts, ends, bounds = texts.words(KINDS)
    hashes = texts.hashes(starts, ends, EXACT)
    capital = KINDS[texts.data[starts]] == 3
    hashes[capital] = mixed(np.minimum(ends - starts, 4)[capital].astype(np.uint64))
    return hashes, bounds


def neighbour_sums(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Signatures of the words near each word, summed by the word's slot; the last column counts the word itself."""
    slot = (hashes >> np.uint64(40)).astype(np.int64) % SLOTS
    out = np.bincount(slot * (WIDTH + 1) + WIDTH, minlength=SLOTS * (WIDTH + 1)).astype(np.float64)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for k in range(2):  # two places of a signature aren't zero
        bits = hashes >> np.uint64(20 * k)
        place, sign = (bits & np.uint64(WIDTH - 1)).astype(np.int64), ((bits >> np.uint64(10)) & np.uint64(1)).astype(np.float64) * 2 - 1
        for step in range(1, NEAR + 1):
            together = np.flatnonzero(doc[step:] == doc[:-step])
            for word, other in ((together, together + step), (together + step, together)):
                out += np.bincount(slot[word] * (WIDTH + 1) + place[other], sign[other], SLOTS * (WIDTH + 1))
    return out.reshape(SLOTS, WIDTH + 1)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all slots from every text of ``docs``; one more column holds a slot's weight when words are pooled."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, WIDTH + 1))
        for batch in batches:
            for part in pieces(batch):
                total += neighbour_sums(*tokens(Texts(part.column("text"))))
        if total.any():
            rows = range(0, SLOTS, SLOT_BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array([*rows], pa.int32()), pa.array([total[at : at + SLOT_BLOCK].tobytes() for at in rows], pa.binary())], ["slot", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, sums in zip(batch.column("slot").to_pylist(), batch.column("sums")):
                held[slot] = held.get(slot, 0) + np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([*held], pa.int32()), pa.array([x.tobytes() for x in held.values()], pa.binary())], ["slot", "sums"])

    kind = "slot int, sums binary"
    sums = np.zeros((SLOTS, WIDTH + 1))
    for row in docs.select("text").mapInArrow(collect, kind).repartition("slot").mapInArrow(add, kind).collect():
        sums[row.slot : row.slot + SLOT_BLOCK] = np.frombuffer(row.sums).reshape(-1, WIDTH + 1)
    count = sums[:, WIDTH:]
    vectors = sums[:, :WIDTH] / np.maximum(count, 1)
    vectors -= (vectors * count).sum(axis=0) / max(count.sum(), 1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    rare = 1e-3 / (1e-3 + count / max(count.sum(), 1))
    return np.hstack([vectors, rare]).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and spread of its words' vectors, both weighted by rarity, the mean weight, how alike words next to each other are, and the number of words as a logarithm."""
    hashes, bounds = tokens(texts)
    found = vectors[(hashes >> np.uint64(40)).astype(np.int64) % SLOTS]
    count = np.diff(bounds)
    full = np.flatnonzero(count)
    out = np.zeros((len(texts), 2 * WIDTH + 3), np.float32)
    if len(full):
        weight = found[:, WIDTH:].copy()
        alike = np.append(np.einsum("ij,ij->i", found[1:, :WIDTH], found[:-1, :WIDTH]), 0)
        alike[bounds[full + 1] - 1] = 0
        found[:, :WIDTH] *= weight
        sums = np.add.reduceat(found, bounds[full], axis=0)
        total = np.maximum(sums[:, WIDTH:], 1e-9)
        mean = sums[:, :WIDTH] / total
        found[:, :WIDTH] *= found[:, :WIDTH] / np.maximum(weight, 1e-9)
        squares = np.add.reduceat(found[:, :WIDTH], bounds[full], axis=0) / total
        n = count[full, None]
        out[full] = np.hstack([mean, np.sqrt(np.maximum(squares - mean**2, 0)), total / n, np.add.reduceat(alike, bounds[full])[:, None] / n, np.log(n)])
    return out


class Network:
    """One hidden layer of tanh units and a logistic output, trained with Adam."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, fit: Fit = Fit()):
        rng = np.random.default_rng(fit.seed)
        self.centre, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        self.weights = [rng.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], fit.hidden)), np.zeros(fit.hidden), rng.normal(0, fit.hidden**-0.5, fit.hidden), np.zeros(1)]
        self.temperature = 1.0
        order = rng.permutation(len(rows))
        unseen, seen = np.split(order, [len(order) // 5])
        means, squares, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(fit.epochs):
            for at in np.array_split(rng.permutation(seen), max(1, len(seen) // fit.batch)):
                x = (rows[at] - self.centre) / self.scale
                hidden = np.tanh(x @ self.weights[0] + self.weights[1])
                error = (1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]))) - labels[at]) / len(at)
                back = np.outer(error, self.weights[2]) * (1 - hidden**2)
                step += 1
                for k, slope in enumerate([x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]):
                    slope = slope + fit.decay * self.weights[k]
                    means[k], squares[k] = 0.9 * means[k] + 0.1 * slope, 0.999 * squares[k] + 0.001 * slope**2
                    self.weights[k] = self.weights[k] - fit.rate * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
        if len(unseen):
            out, truth = self.output(rows[unseen]), labels[unseen]
            losses = {t: np.logaddexp(0, np.where(truth > 0, -out, out) / t).mean() for t in np.geomspace(0.25, 8, 61)}
            self.temperature = min(losses, key=losses.get)

    def output(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.centre) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(rows) / self.temperature, -30, 30)))


def with_quality(docs: DataFrame, labels: DataFrame, into: str = "score", fit: Fit = Fit()) -> DataFrame:
    """``docs`` (doc_id, text and any others) with a score from 0 to 1 in the column ``into``, learnt from ``labels`` (doc_id, quality 0 or 1).

    Without any usable label all scores are 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vectors = spark.sparkContext.broadcast(word_vectors(docs))
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    share = fit.labelled_rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).collect()
    marks = spark.sparkContext.broadcast({r.doc_id: r.quality for r in drawn})

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            batch = batch.filter(pa.array([i in marks.value for i in ids], pa.bool_()))
            for part in pieces(batch):
                rows = pooled(Texts(part.column("text")), vectors.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array([x.tobytes() for x in rows], pa.binary())], ["doc_id", "numbers"])

    found = sorted(docs.select("doc_id", "text").mapInArrow(examples, "doc_id long, numbers binary").collect())
    rows = np.array([np.frombuffer(r.numbers, np.float32) for r in found]).reshape(len(found), 2 * WIDTH + 3)
    network = spark.sparkContext.broadcast(Network(rows, np.array([marks.value[r.doc_id] for r in found]), fit) if found else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                model = network.value
                scores = model.probability(pooled(Texts(part.column("text")), vectors.value)) if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, into])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame, fit: Fit = Fit()) -> DataFrame:
    """doc_id and score of each row of ``docs``."""
    return with_quality(docs.select("doc_id", "text"), labels, "score", fit).select("doc_id", "score")


def held_out() -> Column:
    """Every third document, by the checksum of its id, stays out of the labels that are learnt."""
    return remainder(3) == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out to judge the scores."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scores = quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
