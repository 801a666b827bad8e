"""Byte-level BPE against the tiktoken library and exact round trips."""

import os
import random

import tiktoken

from cartflow.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def reference():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.Vocabulary(PATH).ranks, special_tokens={})


def texts():
    rng = random.Random(3)
    parts = ["the", "Thereation", "ß", "é", "’", "'s", "'", " ", "  ", "   ", "\n", "\t", " \n ", "\x1c", "\x85", " ", "　", "12", "²", "Ⅷ", "日本", "🎉", "é", "<|endoftext|>", "!!", "_", "K"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    return [*mixed, "", None, "a" * 5000, " " * 3000 + "x", "xyz" * 70 + " end", "word " * 30000]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    rows = [(i, t, 7) for i, t in enumerate(texts())] + [(None, "no id", 7), (0, texts()[0], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    want = reference()
    assert len(got) == len(rows)
    for row, (doc_id, text, _) in zip(got, rows):
        assert row.doc_id == doc_id
        assert row.ids == want.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(row.decoded) == (text or "").encode()


def test_short_and_long_pieces_merge_alike():
    vocabulary = bpe.Vocabulary(PATH)
    rng = random.Random(4)
    pieces = [bytes(rng.choices(b"theraniong \xc3\xa9", k=rng.randint(1, 64))) for _ in range(500)]
    side_by_side = bpe.merge_short(pieces, 64, vocabulary)
    assert all(bpe.merge_long(p, vocabulary).astype("<u4").tobytes() == ids for p, ids in zip(pieces, side_by_side))


def test_no_documents_and_null_ids(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
    assert bytes(bpe.decode(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), PATH).first().decoded) == b""
