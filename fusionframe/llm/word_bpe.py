"""Byte-pair encoding as a streaming transducer with bounded lookahead.

A merge can change a token only through a chain of overlapping merges of ever
higher priority to its right. The longest such chain of the merge list bounds
how far beyond a token's end the input can matter, so the transducer holds a
small multiple of that, however long a word is, and emits tokens as soon as they
are stable: when that many characters follow, or when the word has ended. Many
words go through it side by side, as array operations. Decoding is a state
machine as well: it takes ids in parts and keeps only what an unfinished
character needs.

Made for tokenizer files that drop white space, lower-case, cut words with one
pattern and mark word ends with a suffix. White space never joins a token, so a
worker keeps the ids of words it has seen and joins them.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.llm.text import pieces
from fusionframe.session import ship_package
from fusionframe.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a worker keeps; when there are more, it starts afresh.
KEPT_WORDS = 500_000

#: White space as Unicode defines it (str.split also cuts at \x1c to \x1f).
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    return [w for w in SPACE.split(text) if w] if SEPARATORS.search(text) else text.split()


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself where it is printable, else the next one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class MergeList:
    """Ranked merges of symbols, with the lookahead that makes tokens stable."""

    def __init__(self, merges: Iterable[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        self.ranks = {(a, b): k for k, (a, b) in enumerate(merges)}
        self.lookahead = self._sufficient_lookahead()
        #: Characters of a word that a transducer may hold: the lookahead, and always a token beside it.
        self.room = 4 * self.lookahead + 64 + max((self._length(a + b) for a, b in self.ranks), default=1)

    def _length(self, symbol: str) -> int:
        return len(symbol.removesuffix(self.suffix)) if self.suffix else len(symbol)

    def _sufficient_lookahead(self) -> int:
        """Characters beyond a token's end that can still change it.

        ``taken[x]``: how far the merges that take x as their left part reach
        beyond x, counting what may in turn keep their right part from forming.
        ``formed[x]``: the same for the symbols that end x, up to the merge that
        forms it. Going through the merges by rank, each chain only holds merges
        that come before the one it can prevent.
        """
        taken: dict[str, int] = {}
        formed: dict[str, int] = {}
        for left, right in self.ranks:
            beyond = max(taken.get(right, 0), formed.get(right, 0))
            whole = left + right
            formed[whole] = max(formed.get(whole, 0), beyond)
            taken[left] = max(taken.get(left, 0), self._length(right) + beyond)
        return max([*taken.values(), *formed.values(), 0])

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge the pair of lowest rank, the leftmost of equals, until none is left."""
        ranks, none = self.ranks, len(self.ranks)
        while len(symbols) > 1:
            found = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
            best = min(found)
            if best == none:
                break
            out, k, last = [], 0, len(symbols) - 1
            while k <= last:
                if k < last and found[k] == best:
                    out.append(symbols[k] + symbols[k + 1])
                    k += 2
                else:
                    out.append(symbols[k])
                    k += 1
            symbols = out
        return symbols


class MergeTable:
    """A merge list over vocabulary ids, applied to many words at a time."""

    def __init__(self, merges: MergeList, ids: dict[str, int]):
        self.size = len(ids) + 1
        self.lookahead, self.room = merges.lookahead, merges.room
        #: Characters of each vocabulary entry.
        self.widths = np.zeros(max(ids.values(), default=0) + 1, np.int64)
        self.widths[list(ids.values())] = [merges._length(s) for s in ids]
        known = [(ids[a] * self.size + ids[b], rank, ids[a + b]) for (a, b), rank in merges.ranks.items() if a in ids and b in ids and a + b in ids]
        table = np.array(sorted(known), np.int64).reshape(-1, 3)
        self.pairs, self.ranks, self.merged = (np.append(table[:, k], np.iinfo(np.int64).max) for k in range(3))

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the table; the last row stands for pairs that never merge."""
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, at, len(self.pairs) - 1)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within words of ``lengths`` symbols each; returns the tokens and their number per word.

        Each round merges the pair of lowest rank in every word that still has
        one, which is the order in which a word on its own is merged.
        """
        lengths = lengths.copy()
        out = np.zeros(len(symbols), np.int64)
        home = np.cumsum(lengths) - lengths
        word = np.flatnonzero(lengths)
        pairs = np.full(len(symbols), len(self.pairs) - 1)
        if len(symbols) > 1:
            pairs[:-1] = self._places(symbols[:-1], symbols[1:])
        pairs[np.cumsum(lengths[word]) - 1] = len(self.pairs) - 1
        while len(word):
            n = lengths[word]
            starts = np.cumsum(n) - n
            ranks = self.ranks[pairs]
            best = np.minimum.reduceat(ranks, starts)
            active = best < self.ranks[-1]
            if not active.all():
                kept = np.repeat(active, n)
                done = np.flatnonzero(~kept)
                shift = np.repeat(home[word] - starts, n)
                out[done + shift[done]] = symbols[done]
                symbols, pairs, ranks, word, best, n = symbols[kept], pairs[kept], ranks[kept], word[active], best[active], n[active]
                if not len(word):
                    break
            hit = ranks == np.repeat(best, n)
            at = np.flatnonzero(hit)
            # Of overlapping equal pairs, as in "aaa", every second one merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.merged[pairs[at]]
            pairs[at] = pairs[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            owner = np.repeat(np.arange(len(word)), n)
            lengths[word] -= np.bincount(owner[at], minlength=len(word))
            at = at - np.arange(len(at))
            symbols, pairs, owner = symbols[kept], pairs[kept], owner[kept]
            for changed in (at, at[at > 0] - 1):
                changed = changed[changed + 1 < len(symbols)]
                changed = changed[owner[changed] == owner[changed + 1]]
                pairs[changed] = self._places(symbols[changed], symbols[changed + 1])
        total = np.cumsum(lengths) - lengths
        return out[np.repeat(home - total, lengths) + np.arange(lengths.sum())], lengths


    def transduce(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words of ``lengths`` symbols each, and their number per word.

        All words advance side by side. In each step a word holds ``room`` symbols
        at most and emits the tokens that are stable.
        """
        begin = np.cumsum(lengths) - lengths
        emitted, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        word = np.flatnonzero(lengths)
        while len(word):
            held = np.minimum(self.room, lengths[word])
            before = np.cumsum(held) - held
            tokens, counts = self.merge(symbols[np.repeat(begin[word] - before, held) + np.arange(held.sum())], held)
            ended = held == lengths[word]
            owner = np.repeat(np.arange(len(word)), counts)
            if not ended.all():
                width = self.widths[tokens]
                stable = ended[owner] | (np.cumsum(width) - before[owner] <= held[owner] - self.lookahead)
                tokens, owner, width = tokens[stable], owner[stable], width[stable]
                done = np.bincount(owner, width, len(word)).astype(np.int64)
                begin[word] += done
                lengths = lengths.copy()
                lengths[word] -= done
            emitted.append(tokens)
            owners.append(word[owner])
            word = word[~ended]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable") if len(owners) > 2 else slice(None)
        return np.concatenate(emitted)[order], np.bincount(owner, minlength=len(lengths))


class WordTransducer:
    """The same for one word whose letters arrive in parts, as from a stream."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.held = ""

    def feed(self, letters: str) -> Iterator[str]:
        """Take more letters and emit the tokens that no later letter can change."""
        room = self.merges.room
        for at in range(0, len(letters), room):
            self.held += letters[at : at + room]
            if len(self.held) <= room:
                continue
            stable = len(self.held) - self.merges.lookahead - 1
            done = 0
            for token in self.merges.merge(list(self.held[:-1])):
                if done + len(token) > stable:
                    break
                done += len(token)
                yield token
            self.held = self.held[done:]

    def finish(self) -> list[str]:
        """The rest of the word, with its end marked."""
        held, self.held = self.held, ""
        return self.merges.merge([*held[:-1], held[-1] + self.merges.suffix]) if held else []


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        model = made["model"]
        if not model.get("end_of_word_suffix") or made["pre_tokenizer"]["pretokenizers"][0]["behavior"] != "Removed":
            raise ValueError(f"{path} isn't a tokenizer of whole words with marked ends")
        self.ids: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = MergeList((tuple(m) for m in merges), model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(made["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.token_bytes = {i: t.encode() for i, t in self.tokens.items()}
        values, end = {letter: b for b, letter in self.letters.items()}, self.merges.suffix
        #: What each id stands for in a text; a word's end becomes a space.
        self.text_bytes = {i: bytes(map(values.__getitem__, t.removesuffix(end))) + b" " * t.endswith(end) for t, i in self.ids.items() if t not in self.special}
        self.text_bytes |= {i: t.encode() + b" " for t, i in self.special.items()}
        self.table = MergeTable(self.merges, self.ids)
        inner, last = ([self.ids[self.letters[b] + end] for b in range(256)] for end in ("", self.merges.suffix))
        self.inner, self.last = np.array(inner), np.array(last)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _cut(self, word: str) -> list[str]:
        """Parts of a run of characters without white space: special tokens, and what the pattern finds between them."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        out = []
        for k, piece in enumerate(self.cut_special.split(word) if self.cut_special and "<" in word else [word]):
            if k % 2:
                out.append(piece)
            elif piece:
                # One letter at a time, as the library does: a sigma that ends a word stays a plain one.
                piece = piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                out += self.pattern.findall(piece)
        return out

    def _learn(self, parts: list[str]) -> None:
        """Send new parts through the transducer and keep their ids."""
        held = [p.encode() for p in parts]
        lengths = np.array([len(x) for x in held], np.int64)
        letters = np.frombuffer(b"".join(held), np.uint8)
        symbols = self.inner[letters]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[letters[ends]]
        tokens, counts = self.table.transduce(symbols, lengths)
        tokens, bounds = tokens.astype("<u4").tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
        self.parts.update((part, tokens[a:b]) for part, a, b in zip(parts, bounds, bounds[1:]))
        self.parts.update((t, np.array([i], "<u4").tobytes()) for t, i in self.special.items())

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
            self.parts.clear()
        cut = [split_words(text) for text in texts]
        new = {word: self._cut(word) for word in set().union(*cut).difference(self.words)}
        if new:
            self._learn(list({p for parts in new.values() for p in parts}.difference(self.parts, self.special)))
            self.words.update((word, b"".join(map(self.parts.__getitem__, parts))) for word, parts in new.items())
        out = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for word in [w for w in new if len(w) > 100]:
            del self.words[word]
            for part in new[word]:
                self.parts.pop(part, None)
        return out

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


class PieceDecoder:
    """Vocabulary entries of ids that arrive in parts, with a space between each two: what a tokenizer file without a decoder gives."""

    def __init__(self, bpe: WordBpe):
        self.pieces, self.begun = bpe.token_bytes, False

    def feed(self, ids: np.ndarray) -> bytes:
        if not len(ids):
            return b""
        out = b" ".join(map(self.pieces.__getitem__, ids.tolist()))
        out, self.begun = (b" " + out if self.begun else out), True
        return out


class TextDecoder:
    """Readable text of ids that arrive in parts; word ends become spaces, and a character's bytes wait until it is complete."""

    def __init__(self, bpe: WordBpe):
        self.bytes = bpe.text_bytes
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.bytes.__getitem__, ids)), last)


_loaded: dict[str, WordBpe] = {}


def loaded(path: str) -> WordBpe:
    """The encoder of a file, read once by each Python worker."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode each whole text; a null text is an empty one.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers),
    decoded (UTF-8 bytes of the vocabulary entries, joined by spaces) and restored
    (readable text, with a space after each word), one row per input row.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(path)
        for batch in batches:
            for part in pieces(batch):
                ids = bpe.encode_all([text or "" for text in part.column("text").to_pylist()])
                decoded = [PieceDecoder(bpe).feed(np.frombuffer(x, "<u4")) for x in ids]
                restored = [TextDecoder(bpe).feed(np.frombuffer(x, "<u4").tolist(), True) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()), pa.array(restored, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded", "restored"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids binary, decoded binary, restored string")


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of each document's ids, of its decoded entries and of its readable text."""
    digests = (F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256") for name in ("ids", "decoded", "restored"))
    return encode_documents(docs, path).select("doc_id", "n_tokens", *digests)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and decoded text, to compare corpora across tokenizer versions."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_path())
