"""Byte-pair encoding against the tiktoken library, and back."""

import os
import random

import pytest
import tiktoken

from tallyspark.llm import byte_pairs


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.Vocabulary(os.path.join(folder, request.param))


def made_up_texts():
    rng = random.Random(3)
    letters = "ab eé'sßt-=\n\t 09日本Ω😀 \x1c\x85"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(400)]
    texts += [c * n for c in ("a", "-", " ", "é", "日", "0", "ab", "\n") for n in (2, 7, 99, 100, 101, 1000)]
    texts += ["<|endoftext|> isn't special", "it's I'll WE'RE", "x" * 50_000 + " end", "".join(rng.choices("abcdefghij0123456789", k=20_000))]
    return [None, "", *texts, texts[0]]


def test_same_tokens_as_tiktoken_and_back(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE_CHARS", 10_000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    known = tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == known.encode_ordinary(text), text[:50]
        assert bytes(row.decoded) == text.encode()


def test_no_rows(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(empty, vocabulary), vocabulary).count() == 0
