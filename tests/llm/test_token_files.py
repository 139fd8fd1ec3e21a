"""Token files against encoding each text on its own."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fusionframe.llm.token_files import LibraryEncoder, read_token_files, token_file_index, write_token_files
from fusionframe.llm.word_bpe import tokenizer_path


def plain(rows):
    library, out, start = Tokenizer.from_file(tokenizer_path()), [], 0
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_odd_texts(spark, tmp_path):
    rows = [(9, "Word, word. WORD x.y, Été, <|endoftext|>."), (2, None), (5, ""), (7, "\x1ca,\x1cb " + "long" * 90_000), (5, "a"), (11, "I'll, don't. .,"), (None, "no id, 3.5, a,b. été. É.")]
    docs = spark.createDataFrame([(*r, "odd") for r in rows], "doc_id long, text string, part string")
    parts = write_token_files(docs, f"file://{tmp_path}/ids", tokenizer_path())
    kind = LibraryEncoder(tokenizer_path()).kind.str
    got = read_token_files(parts, f"file://{tmp_path}/ids", kind).orderBy("start").collect()
    assert [tuple(r) for r in got] == plain(sorted(rows, key=lambda r: (r[0] or 0, r[1] or "")))
    empty = write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_path())
    assert read_token_files(empty, str(tmp_path / "none"), kind).collect() == []


def test_documents_in_order(spark, tiny_dir):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).collect())
    assert sorted(tuple(r) for r in token_file_index(spark, tiny_dir).collect()) == plain(rows)


def test_words_are_forgotten_and_learnt_again(tiny_dir, monkeypatch):
    texts = pq.read_table(os.path.join(tiny_dir, "documents.parquet")).column("text").combine_chunks()
    whole = LibraryEncoder(tokenizer_path()).encode(texts)
    monkeypatch.setattr("fusionframe.llm.token_files.KEPT_WORDS", 500)
    encoder = LibraryEncoder(tokenizer_path())
    parts = [encoder.encode(texts.slice(k, 7)) for k in range(0, len(texts), 7)]
    assert np.array_equal(np.concatenate([ids for ids, _ in parts]), whole[0])
    assert np.array_equal(np.concatenate([np.diff(bounds) for _, bounds in parts]), np.diff(whole[1]))


def test_files_are_read_by_several_tasks(spark, tmp_path):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('word ', id) text")
    parts = write_token_files(docs.repartition(8), str(tmp_path / "many"), tokenizer_path())
    found = read_token_files(parts, str(tmp_path / "many"), LibraryEncoder(tokenizer_path()).kind.str)
    assert found.count() == 4000
    if parts.count() > 1:
        assert found.select(F.spark_partition_id()).distinct().count() > 1
