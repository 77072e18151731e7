"""Byte-pair encoding against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierkit.llm.bytepair import BytePairs, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "a", "<|endoftext|>", "x <|endoftext|> y  <|endoftext|>", " \n\n  a\r\n", "a" * 5000, " " * 3000,
       "ab" * 4000, "é" * 1000, "՘a 1ᲊ", "don't  we'LL", "\U0001f600‍❤", "\u0085  x"]


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def agree(pairs, library, text):
    ids = np.frombuffer(pairs.encode(text), "<i4")
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
    assert pairs.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_the_library_does(pairs, library, text):
    agree(pairs, library, text)


def test_random_texts_encode_as_the_library_does(pairs, library):
    rng = random.Random(3)
    tokens = [b.decode("utf-8", "ignore") for b in pairs.bytes_of.values()]
    for _ in range(3000):
        agree(pairs, library, "".join(rng.choice(tokens) for _ in range(rng.randint(1, 6))))
        agree(pairs, library, "".join(rng.choice("abcdehiorstn") for _ in range(rng.randint(1, 60))))
        agree(pairs, library, "".join(chr(rng.choice([rng.randrange(32, 900), rng.randrange(0x3000, 0xA000), 32, 32, 32, 10]))
                                      for _ in range(rng.randint(1, 40))))


def test_broken_bytes_decode_to_replacement_characters(pairs, library):
    ids = [pairs.id_of[b"\xe2"], pairs.id_of[b"a"], pairs.id_of[b"\xff"]]
    assert pairs.decode(np.array(ids)) == library.decode(ids) == "�a�"


def test_table_round_trip(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "one"), (3, "again"), (3, "again"), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    ids = docs.select("text", encode_texts(spark, F.col("text"), PATH).alias("ids"))
    back = ids.select("text", "ids", decode_ids(spark, F.col("ids"), PATH).alias("decoded")).collect()
    assert len(back) == len(rows)
    assert all(r.decoded == (r.text or "") and (r.ids == []) == (not r.text) for r in back)
    empty = docs.limit(0).select(encode_texts(spark, F.col("text"), PATH).alias("ids"))
    assert empty.collect() == []
