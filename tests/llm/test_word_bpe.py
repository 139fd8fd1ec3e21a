"""The transducer against the tokenizers library and against merging whole words."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from fusionframe.llm.word_bpe import MergeList, MergeTable, TextDecoder, WordBpe, WordTransducer, token_digests, tokenizer_path

TEXTS = [
    "Hello, World's END <|endoftext|>x<|startoftext|> <|endof 12ab  Été é ΣΑΣ İx", None, "", "  \n\t ", "a" * 5000 + "b", "don't I'LL 're''s it's",
    "\x1c\x1da\x1eb \x85c\xa0d​e᠎f　g\x00h ﻿i", "你好 \U0001f44d\U0001f3fd ½ ² x_y __ กำ", "inini" * 700 + "!", "ththethe" * 400, "?" * 3000, "ßﬁǅ",
]


def test_equals_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path())
    docs = spark.createDataFrame([(k, t, "odd") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = {r[0]: tuple(r)[1:] for r in token_digests(docs, tokenizer_path()).collect()}
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[k][:3] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()), text
    assert token_digests(docs.limit(0), tokenizer_path()).collect() == []


def test_restored_text_has_every_word(spark):
    docs = spark.createDataFrame([(1, "Don't  stop: caf\u00e9 \U0001f44d!"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.restored_sha256 for r in token_digests(docs, tokenizer_path()).collect()}
    assert got == {1: hashlib.sha256("don 't stop : caf\u00e9 \U0001f44d! ".encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_documents_equal_the_library(spark, tiny_dir):
    library = Tokenizer.from_file(tokenizer_path())
    bpe = WordBpe(tokenizer_path())
    for row in spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).collect():
        assert np.frombuffer(bpe.encode(row.text), "<u4").tolist() == library.encode(row.text, add_special_tokens=False).ids


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(3)
    for _ in range(150):
        symbols, merges = ["a", "b", "c"], []
        for _ in range(rng.randrange(1, 14)):
            pair = rng.choice(symbols), rng.choice(symbols)
            if pair not in merges and pair[0] + pair[1] not in symbols and len(pair[0] + pair[1]) < 9:
                merges.append(pair)
                symbols.append(pair[0] + pair[1])
        rules = MergeList(merges)
        text = "".join(rng.choice("aab" if rng.random() < 0.5 else "abc") for _ in range(1500))
        word = WordTransducer(rules)
        got = [t for at in range(0, len(text), 37) for t in word.feed(text[at : at + 37])] + word.finish()
        assert got == rules.merge(list(text))
        assert len(word.held) <= rules.room
        sizes = [0, 1400, 1, 0, 99]
        table = MergeTable(rules, {s: k for k, s in enumerate(symbols)})
        table.room = rules.lookahead + max(map(len, symbols))  # As little as can work, so that words take many steps.
        tokens, counts = table.transduce(np.array(["abc".index(c) for c in text]), np.array(sizes))
        bounds, starts = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(sizes))
        assert [[symbols[t] for t in tokens[a:b]] for a, b in zip(bounds, bounds[1:])] == [rules.merge(list(text[a:b])) for a, b in zip(starts, starts[1:])]
        ids = {s: k for k, s in enumerate(symbols)}
        words = [text[k : k + rng.randrange(0, 30)] for k in range(0, 1500, 30)]
        tokens, counts = MergeTable(rules, ids).merge(np.array([ids[c] for w in words for c in w], np.int64), np.array([len(w) for w in words]))
        bounds = np.append(0, np.cumsum(counts))
        assert [[symbols[t] for t in tokens[a:b]] for a, b in zip(bounds, bounds[1:])] == [rules.merge(list(w)) for w in words]


def test_text_decoder_holds_back_unfinished_characters():
    bpe = WordBpe(tokenizer_path())
    ids = np.frombuffer(bpe.encode("Café \U0001f9ff ok"), "<u4").tolist()
    decoder = TextDecoder(bpe)
    assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], True) == "café \U0001f9ff ok "
