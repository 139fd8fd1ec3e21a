"""Text probabilities from a hierarchical Pitman-Yor model of words.

A context is the word before; a text's first word follows the end of a text. Each
context is a restaurant whose customers are the words seen after it and whose
dishes are the distinct words; every table sends one customer on to the root
restaurant, which all contexts share. Tables are sampled by Gibbs sweeps: the
customers of a dish leave and are seated anew, given everybody else's tables.
Tables are averaged over the sweeps after the first ones, and with them the
predictive probabilities. A word that no training text has stands for the one
unknown word of the vocabulary; its probability is that of a new dish.

Counts cover all training texts. Texts are dealt into blocks, and a block asks
once for each of its distinct pairs of context and word. A word's counts in all
contexts meet in one bucket, where they are seated. A context's words lie in many
buckets, so its tables are summed over all of them between sweeps. A pair seen
once always has one table, so sweeps carry only those seen more often.

There are nearly as many distinct pairs as words of text. So what moves between
steps is packed: sorted numbers as differences, a word once for all its contexts,
and a context as the first 48 bits of its hash. Two contexts that agree in those
share a restaurant. Each step removes what only the step before it needed.

Words are runs of characters outside white space, A-Z lower-cased, and each text
ends with one more token. A null or empty text is that token alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.llm.text import NOT_SPACE, Texts, groups_of, pieces, remainder, text_bytes
from fusionframe.session import Steps, ship_package
from fusionframe.sources.tables import read_table

#: Text that one task holds as numbers, at about ten times its size.
BLOCK_BYTES = 8_000_000
#: Hash of the token that ends every text.
END = np.uint64(256)
#: The part of a hash that tells contexts apart.
CONTEXT_BITS = np.uint64(2**64 - 2**16)

#: Packed arrays that one block or bucket has for another, and numbers to be summed over all.
LETTER = "kind string, target int, origin int, size int, data binary, totals array<double>"
SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, logs double, score double"


@dataclass(frozen=True)
class Seating:
    """Discount and strength of contexts and of the root; sweeps in all, and those not averaged."""

    discount: float = 0.8
    strength: float = 10.0
    root_discount: float = 0.7
    root_strength: float = 10.0
    sweeps: int = 8
    burn_in: int = 3


def tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each token of all texts, and the number of tokens of each text."""
    texts = Texts(column)
    starts, ends, bounds = texts.words(NOT_SPACE)
    words = np.full(len(starts) + len(texts), END, np.uint64)
    words[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = texts.hashes(starts, ends)
    return words, np.diff(bounds) + 1


def pairs_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, sorted; for each token its word's place there and a number for its pair, ordered by word and context; the number of tokens of each text."""
    words, sizes = map(np.concatenate, zip(*(tokens(part.column("text")) for part in pieces(table))))
    names, at = np.unique(words, return_inverse=True)
    return names, at, at * np.int64(len(names)) + np.roll(at, 1), sizes


def pack(values: tuple[np.ndarray, ...]) -> tuple[int, bytes]:
    """Arrays in few bytes, and their size before compression. Whole numbers get no more bytes than the largest needs; bytes of equal weight stand together."""
    held = []
    for x in values:
        narrow = x.astype(np.min_scalar_type(x.max())) if len(x) and x.dtype.kind in "iu" and x.min() >= 0 else x
        held.append((x.dtype.str, narrow.dtype.str, narrow.view(np.uint8).reshape(-1, narrow.itemsize).T.tobytes()))
    data = pickle.dumps(held, 5)
    return len(data), pa.compress(data, "zstd", asbytes=True)


def unpack(size: int, data: pa.Buffer | bytes) -> tuple[np.ndarray, ...]:
    held = pickle.loads(pa.decompress(data, size, "zstd"))
    return tuple(np.frombuffer(x, np.uint8).reshape(np.dtype(narrow).itemsize, -1).T.copy().view(narrow).ravel().astype(kind, copy=False) for kind, narrow, x in held)


def _letters(rows: list[tuple]) -> pa.Table:
    """Rows of kind, target, origin, arrays and, if any, totals."""
    kinds, targets, origins, data, *_ = zip(*rows)
    totals = [[float(x) for x in r[4]] if len(r) > 4 else None for r in rows]
    sizes, data = zip(*map(pack, data))
    return pa.table({
        "kind": pa.array(kinds, pa.string()), "target": pa.array(targets, pa.int32()), "origin": pa.array(origins, pa.int32()),
        "size": pa.array(sizes, pa.int32()), "data": pa.array(data, pa.binary()), "totals": pa.array(totals, pa.list_(pa.float64())),
    })


def _read(table: pa.Table, kind: str) -> list[tuple]:
    """Origin and arrays of all letters of a kind, by origin."""
    rows = zip(table.column("kind").to_pylist(), table.column("origin").to_pylist(), table.column("size").to_pylist(), table.column("data"))
    return sorted(((origin, unpack(size, x.as_buffer())) for k, origin, size, x in rows if k == kind), key=lambda x: x[0] or 0)


def _bounds(buckets: int, keys: np.ndarray) -> np.ndarray:
    """Where the share of each bucket begins in ascending hashes, and where the last one ends."""
    home = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    return np.searchsorted(home, np.arange(buckets + 1))


def _dealt(kind: str, origin: int, buckets: int, keys: np.ndarray, *values: np.ndarray) -> list[tuple]:
    """Letters to the buckets of ascending hashes."""
    bounds = _bounds(buckets, keys)
    return [(kind, k, origin, tuple(x[i:j] for x in (keys, *values))) for k, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]


def _ask(buckets: int):
    """Distinct pairs of a block with their number in training texts: words, contexts of each, and what belongs to each context."""

    def run(table: pa.Table) -> pa.Table:
        names, _, home, sizes = pairs_of(table)
        # The last bit tells training texts apart, so one sort finds the pairs and their counts.
        home = np.sort(home * 2 + np.repeat(table.column("training").to_numpy(), sizes))
        starts = groups_of(home >> 1)
        pairs, counts = home[starts] >> 1, np.add.reduceat(home & 1, starts).astype(np.int32)
        first = np.searchsorted(pairs, np.arange(len(names) + 1) * len(names))
        contexts, followed, bounds = names[pairs % len(names)] & CONTEXT_BITS, np.diff(first), _bounds(buckets, names)
        return _letters([
            ("asked", k, table.column("block")[0].as_py(), (names[i:j], followed[i:j], contexts[first[i] : first[j]], counts[first[i] : first[j]]))
            for k, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j
        ])

    return run


def _count(buckets: int):
    """Add up a bucket's pairs; customers and distinct words of each context go where contexts are summed.

    ``totals``: training tokens, distinct words among them, distinct pairs.
    """

    def run(table: pa.Table) -> pa.Table:
        bucket, asked = table.column("target")[0].as_py(), _read(table, "asked")
        blocks, sizes = np.array([block for block, _ in asked]), np.array([len(x[2]) for _, x in asked])
        words, followed, contexts, counts = map(np.concatenate, zip(*(x for _, x in asked)))
        del asked
        names, word = np.unique(words, return_inverse=True)
        keys, context = np.unique(contexts, return_inverse=True)
        pairs, home = np.unique(np.repeat(word * len(keys), followed) + context, return_inverse=True)
        customers = np.bincount(home, counts, len(pairs)).astype(np.int32)
        word, context = pairs // len(keys), pairs % len(keys)
        seen = np.bincount(word, customers, len(names))
        several = keys[np.bincount(context[customers > 1], minlength=len(keys)) > 0]
        return _letters([
            ("pairs", bucket, None, (_steps(pairs), np.array([len(keys)]), customers, several), (seen.sum(), (seen > 0).sum(), (customers > 0).sum())),
            ("home", bucket, None, (blocks, sizes, np.concatenate([_steps(x) for x in np.split(home, np.cumsum(sizes)[:-1])]))),
            *_dealt("context", bucket, buckets, keys, np.bincount(context, customers, len(keys)).astype(np.int64), np.bincount(context[customers > 0], minlength=len(keys))),
        ])

    return run


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=0)


def _pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and customers of a bucket's pairs, and the hashes of contexts that have a pair with several customers."""
    steps, contexts, customers, several = _read(table, "pairs")[0][1]
    pairs = np.cumsum(steps)
    return (pairs // contexts[0]).astype(np.int32), (pairs % contexts[0]).astype(np.int32), customers, several


def _sum(reply: str):
    """Add up customers and tables of contexts over all letters, and answer those of kind ``reply``."""

    def run(table: pa.Table) -> pa.Table:
        here, letters = table.column("target")[0].as_py(), [(kind, *x) for kind in ("context", "more") for x in _read(table, kind)]
        keys, home = np.unique(np.concatenate([x[0] for *_, x in letters]), return_inverse=True)
        customers, tables = (np.bincount(home, np.concatenate([x[k] for *_, x in letters]), len(keys)) for k in (1, 2))
        parts = np.split(home, np.cumsum([len(x[0]) for *_, x in letters])[:-1])
        return _letters([("sums", origin, here, (customers[at], tables[at])) for (kind, origin, _), at in zip(letters, parts) if kind == reply])

    return run


def _sums(table: pa.Table) -> list[np.ndarray]:
    """Customers and tables of a bucket's contexts, in the order in which it sent them."""
    return [np.concatenate([np.zeros(0), *(x[k] for _, x in _read(table, "sums"))]) for k in (0, 1)]


#: What a bucket keeps of its pairs with several customers.
HELD = ("word", "contexts", "context", "used", "apart", "customers", "tables", "mean")


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sat down one after another.

    ``fresh`` is the weight of a new table. Customers come in groups, each as
    large as all before it, and a group sees the tables that stood when it came.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    while True:
        group = np.minimum(seated, customers - seated)
        if not group.any():
            return tables
        weight = fresh / (fresh + np.maximum(seated - discount * tables, 1e-12))
        tables = tables + rng.binomial(group, np.clip(weight, 0, 1))
        seated = seated + group


def first_tables(word: np.ndarray, context: np.ndarray, customers: np.ndarray, tables: np.ndarray) -> dict[str, np.ndarray]:
    """One table for each pair that has several customers; ``tables`` are those of each context."""
    many = np.flatnonzero(customers > 1)
    used, at = np.unique(context[many], return_inverse=True)
    return {
        "word": word[many], "contexts": np.bincount(word, customers > 0)[word[many]], "context": at.astype(np.int32), "used": used, "apart": tables[used],
        "customers": customers[many], "tables": np.ones(len(many), np.int32), "mean": np.zeros(len(many), np.float32),
    }


def seat_again(held: dict[str, np.ndarray], more: np.ndarray, served: float, dishes: float, sweep: int, seating: Seating, rng: np.random.Generator) -> None:
    """One sweep. Contexts have ``more`` tables than distinct words, and all contexts together ``served`` tables."""
    tables = held["tables"]
    at_root = held["contexts"] + np.bincount(held["word"], tables - 1)[held["word"]]
    new_dish = (seating.root_strength + seating.root_discount * dishes) / max(dishes, 1)
    below = (np.maximum(at_root - tables - seating.root_discount, 0) + new_dish) / (seating.root_strength + served)
    others = (held["apart"] + more)[held["context"]]
    held["tables"] = seat(held["customers"].astype(np.int64), (seating.strength + seating.discount * others) * below, seating.discount, rng).astype(np.int32)
    if sweep >= seating.burn_in:
        held["mean"] = held["mean"] + (held["tables"] / (seating.sweeps - seating.burn_in)).astype(np.float32)


def chances(word: np.ndarray, context: np.ndarray, customers: np.ndarray, mean: np.ndarray, sums: list[np.ndarray], served: float, dishes: float, seating: Seating) -> np.ndarray:
    """Probability of each pair's word after its context; ``mean`` has the tables of pairs with several customers."""
    tables = np.minimum(customers, 1).astype(float)
    tables[customers > 1] = mean
    at_root = np.bincount(word, tables)[word]
    unknown = seating.root_strength + seating.root_discount * dishes
    below = np.where(at_root > 0, at_root - seating.root_discount, unknown) / (seating.root_strength + served)
    guests, all_tables = (x[context] for x in sums)
    return (customers - seating.discount * tables + (seating.strength + seating.discount * all_tables) * below) / (seating.strength + guests)


def _begin(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        word, context, customers, several = _pairs(table)
        held = first_tables(word, context, customers, _sums(table)[1])
        held["used"] = several
        return _state(table.column("target")[0].as_py(), buckets, held, held["tables"])

    return run


def _state(bucket: int, buckets: int, held: dict[str, np.ndarray], tables: np.ndarray) -> pa.Table:
    """A bucket's seating, and what its contexts have in tables beyond one for each word."""
    more = np.bincount(held["context"], tables - 1.0, len(held["used"]))
    return _letters([("state", bucket, None, tuple(held.values()), (more.sum(),)), *_dealt("more", bucket, buckets, held["used"], np.zeros(len(more)), more)])


def _held(table: pa.Table) -> dict[str, np.ndarray]:
    return dict(zip(HELD, _read(table, "state")[0][1]))


def _sweep(buckets: int, sweep: int, served: float, dishes: float, seating: Seating):
    def run(table: pa.Table) -> pa.Table:
        bucket, held = table.column("target")[0].as_py(), _held(table)
        seat_again(held, _sums(table)[1], served, dishes, sweep, seating, np.random.default_rng([bucket, sweep]))
        return _state(bucket, buckets, held, held["mean" if sweep == seating.sweeps - 1 else "tables"])

    return run


def _answer(served: float, dishes: float, seating: Seating):
    """Tell each block the probabilities of its pairs, and how often training texts have its words."""

    def run(table: pa.Table) -> pa.Table:
        word, context, customers, _ = _pairs(table)
        chance = chances(word, context, customers, _held(table)["mean"], _sums(table), served, dishes, seating).astype(np.float32)
        counts = np.bincount(word, customers).astype(np.int64)
        blocks, sizes, steps = _read(table, "home")[0][1]
        out = []
        for block, part in zip(blocks.tolist(), np.split(steps, np.cumsum(sizes)[:-1])):
            at = np.cumsum(part)
            out.append(("chance", block, table.column("target")[0].as_py(), (chance[at], counts[word[at[groups_of(word[at])]]])))
        return _letters(out)

    return run


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Token counts and log probabilities of a block's texts."""
    _, at, home, sizes = pairs_of(table)
    chance, counts = map(np.concatenate, zip(*(x for _, x in _read(answers, "chance"))))
    first = np.cumsum(sizes) - sizes
    return pa.table({
        "doc_id": table.column("doc_id"), "training": table.column("training"), "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64)[at], first),
        "logs": np.add.reduceat(np.log10(counts + 1.0)[at], first), "score": np.add.reduceat(np.log10(chance.astype(float))[np.unique(home, return_inverse=True)[1]], first),
    })


def _delivered(letters: DataFrame, read: Callable[[pa.Table], pa.Table]) -> DataFrame:
    return letters.groupBy("target").applyInArrow(read, LETTER)


def _totals(letters: DataFrame, n: int) -> list[float]:
    return [x or 0.0 for x in letters.agg(*(F.sum(F.get("totals", F.lit(k))) for k in range(n))).first()]


def score_documents(docs: DataFrame, training: Column, seating: Seating = Seating()) -> DataFrame:
    """Score all ``docs`` (doc_id, text) after learning from those that ``training`` holds for.

    Returns doc_id, training, n_tokens, n_known (in training texts), train_tokens,
    base_score and score, one row per row of ``docs``. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over a text's tokens: c is the token's count in
    training texts, N all and V the distinct training tokens.
    """
    ship_package(docs.sparkSession)
    blocks = text_bytes(docs) // BLOCK_BYTES + 1
    dealt = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    steps = Steps(docs.sparkSession)
    counted = steps.written(_delivered(dealt.groupBy("block").applyInArrow(_ask(blocks), LETTER), _count(blocks)), "word-pairs")
    n_tokens, dishes, n_pairs = _totals(counted, 3)
    contexts = counted.where("kind = 'context'")
    state = steps.written(_delivered(counted.where("kind = 'pairs'").union(_delivered(contexts, _sum("context"))), _begin(blocks)), "seated-words")
    served = n_pairs
    for sweep in range(seating.sweeps):
        sums = _delivered(state.where("kind = 'more'"), _sum("more"))
        state = steps.written(_delivered(state.where("kind = 'state'").union(sums), _sweep(blocks, sweep, served, dishes, seating)), "seated-words")
        served = n_pairs + _totals(state, 1)[0]
    sums = _delivered(contexts.union(state.where("kind = 'more'")), _sum("context"))
    answers = _delivered(counted.where("kind in ('pairs', 'home')").union(state.where("kind = 'state'")).union(sums), _answer(served, dishes, seating))
    answers = steps.written(answers, "word-chances")
    steps.remove("word-pairs", "seated-words")
    found = dealt.groupBy("block").cogroup(answers.groupBy("target")).applyInArrow(_score, SCORE_SCHEMA)
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(n_tokens + dishes + 1))
    return found.select("doc_id", "training", "n_tokens", "n_known", F.lit(int(n_tokens)).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def perplexity(scores: DataFrame, by: str = "training") -> DataFrame:
    """Perplexity per token of scored documents, for each value of ``by``."""
    return scores.groupBy(by).agg(F.pow(F.lit(10.0), -F.sum("score") / F.sum("n_tokens")).alias("perplexity"))


def corpus_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by the checksum of the id, isn't learnt from."""
    found = score_documents(read_table(spark, data_dir, "documents"), remainder(7) != 2)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
