"""Wavelet matrices and the token shards made of them, against plain arrays."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewise.llm import token_shards
from tablewise.llm.queries import token_files

# Made-up texts with odd spacing, signs and scripts.
TEXTS = [None, "", " ", "aaaaaaa", "it's  a\n\n test\t!", "é中文 ²½ x y \x1c z", "ab" * 5000, "to be or not to be",
         "to be or not to be", "<|endoftext|>"]


@pytest.mark.parametrize("ids", [[], [0], [0, 0, 0], [5], [1, 0, 70_000, 1], list(range(300)) * 3])
def test_wavelet_matrix_equals_the_plain_sequence(ids):
    plain = np.array(ids, np.uint32)
    matrix = token_shards.WaveletMatrix.of(plain)
    assert matrix.ids().tolist() == ids
    assert matrix.at(np.arange(len(ids))).tolist() == ids
    ends = np.arange(len(ids) + 1)
    for token in {*ids[:40], 0, 3, 1 << 20, -1}:
        assert matrix.find(token).tolist() == np.flatnonzero(plain == token).tolist()
        assert matrix.count(token, ends).tolist() == [int((plain[:end] == token).sum()) for end in ends]


def test_shards_give_back_every_id_in_order(spark, scratch_dir):
    d = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(d, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    rows = [(7 * i % 10, text) for i, text in enumerate(TEXTS)] + [(3, "a second row with this id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_shards.write_shards(docs, os.path.join(d, "byte_bpe_50k.tiktoken"), scratch_dir + "/t", ids_per_shard=20)
    got = token_shards.read_documents(spark, scratch_dir + "/t").orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in got]
    want = {(i, *known.encode(text or "", add_special_tokens=False).ids, 2) for i, text in rows}
    assert {(row.document, *part) for row, part in zip(got, ids)} == want
    assert [row.document for row in got] == sorted(i for i, _ in rows)
    assert [row.start for row in got] == np.cumsum([0, *map(len, ids)]).tolist()[:-1]
    assert spark.read.parquet(scratch_dir + "/t/shards").count() > 2

    token = ids[-1][0]
    places = {(row.document, row.start + row.place)
              for row in token_shards.occurrences(spark, scratch_dir + "/t", token).collect()}
    assert places == {(row.document, row.start + i) for row, part in zip(got, ids)
                      for i, one in enumerate(part) if one == token}
    counted = {row.start: row.n for row in token_shards.counts(spark, scratch_dir + "/t", token).collect()}
    assert counted == {row.start: part.count(token) for row, part in zip(got, ids)}


def test_no_documents_give_no_shards(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_shards.write_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                              scratch_dir + "/e")
    assert token_shards.read_documents(spark, scratch_dir + "/e").count() == 0


def test_table_of_token_files(spark, scratch_dir):
    texts = [(2, "one two"), (1, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(scratch_dir + "/documents.parquet")
    d = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(d, "byte_bpe_50k.json"))
    ids = [*known.encode("one two", add_special_tokens=False).ids, 2]
    got = {tuple(row) for row in token_files(spark, scratch_dir).collect()}
    assert got == {(1, 0, 1, zlib.crc32(np.array([2], "<u4").tobytes())),
                   (2, 1, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))}
