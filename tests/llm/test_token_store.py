"""The token store against the tokenizer itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riverbed.llm import token_store

SIGNS = ["a", "The", " ", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x1c", "'s", "don't", "12", ".", "...", "é", "語",
         "<|endoftext|>", "<|", "\r\n", "\0", "\x85", "́", "😀", "!?"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_tokenizer(vocabulary, plain):
    draw, encoder = random.Random(1), token_store.ByteEncoder(vocabulary, most_cached=500)
    for _ in range(20_000):
        text = "".join(draw.choices(SIGNS, k=draw.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), repr(text)


@pytest.mark.parametrize("known", [[0], [7, 255], [7, 256, 50_000], [7, 70_000, 2**31]])
def test_codes_give_every_id(known):
    ids = np.array(random.Random(2).choices(known, k=5000), np.uint32)
    codes = token_store.to_codes(ids)
    assert token_store.from_codes(*codes[:2]).tolist() == ids.tolist()
    assert [token_store.code_at(*codes, at) for at in range(len(ids))] == ids.tolist()


def test_store_round_trip(spark, vocabulary, plain, tmp_path):
    draw = random.Random(3)
    texts = ["".join(draw.choices(SIGNS, k=k)) for k in [0, 1, 5, 50, 500, 30_000] * 6] + [None, ""]
    rows = [(i * 2**40, t, "x") for i, t in enumerate(texts)] + [(0, texts[3], "y"), (0, texts[3], "y"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(4)
    path = str(tmp_path / "tokens")
    token_store.write_tokens(docs, vocabulary, path, shard_tokens=1000)
    found = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert sorted(zip((r.doc_id or -1 for r in found), ids)) == sorted((i or -1, plain(t) + [0]) for i, t, _ in rows)

    wanted = [(2**40, 0), (5 * 2**40, 20_000), (4 * 2**40, 17), (5 * 2**40, 10**9), (5 * 2**40, -1), (-5, 0)]
    single = token_store.tokens_at(spark, path, spark.createDataFrame(wanted, "doc_id long, place int"))
    by_id = {r.doc_id: i for r, i in zip(found, ids)}
    assert {tuple(r) for r in single.collect()} == {(d, p, by_id[d][p]) for d, p in wanted[:3]}


def test_empty_store(spark, vocabulary, tmp_path):
    path = str(tmp_path / "none")
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary, path)
    assert token_store.read_documents(spark, path).count() == 0
