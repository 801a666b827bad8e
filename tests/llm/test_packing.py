"""Packing: ids against the tokenizer, gapless sequences, and few of them."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cartflow.llm.packing import pack, packing_plan, pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def filled(rows, capacity):
    """Checks that every sequence is gapless and within the capacity; returns how many there are."""
    by_sequence = defaultdict(list)
    for length, sequence, offset in rows:
        by_sequence[sequence].append((offset, length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = ["Some words, and  more.\n", None, "", "<|endoftext|> x", "word " * 5000, "a" * 9000, "don't stop " * 372]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    found = defaultdict(list)
    for row in pieces(docs, PATH).collect():
        assert row.start == sum(map(len, found[row.doc_id])) and row.piece == len(found[row.doc_id])
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        assert len(ids) == row.length <= 2048
        found[row.doc_id].append(ids)
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum(found[i], []) == want
        assert len(found[i]) == -(-len(want) // 2048) and all(len(x) == 2048 for x in found[i][1:])


def test_every_row_is_packed_once(spark):
    rng = random.Random(1)
    rows = [(rng.choice([2048, 1500, 700, 683, 682, 30, 1, rng.randint(1, 2048)]), i // 2 if i % 9 else None) for i in range(3000)]
    rows += [(512, 7)] * 1000
    got = pack(spark.createDataFrame(rows, "length long, offset long").withColumnRenamed("offset", "doc_id")).collect()
    assert Counter((r.length, r.doc_id) for r in got) == Counter(rows)
    used = filled([(r.length, r.sequence_id, r.offset) for r in got], 2048)
    assert used <= 1.03 * sum(r.length for r in got) / 2048 + 1


def test_plan_is_close_to_the_fewest_sequences():
    rng = random.Random(2)
    for capacity in (10, 64, 2048):
        for _ in range(20):
            lengths = [min(capacity, max(1, int(rng.paretovariate(1.1) * capacity / 20))) for _ in range(500)]
            rows = []
            for length, _, n, sequence, offset in packing_plan(Counter(lengths), capacity):
                rows += [(length, sequence + i, offset) for i in range(n)]
            assert Counter(r[0] for r in rows) == Counter(lengths)
            fewest = max(-(-sum(lengths) // capacity), sum(2 * x > capacity for x in lengths))
            assert filled(rows, capacity) <= 1.1 * fewest + 1


def test_nothing_to_pack(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long")).collect() == []
