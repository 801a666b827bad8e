"""The corpus pipeline: packed sequences hold the documents' tokens."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_packed_sequences_hold_every_documents_tokens(spark):
    texts = ["Some words, and  more.\n", None, "word " * 5000, "the same", "the same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences, found = defaultdict(list), defaultdict(list)
    for row in sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == len(sequences[row.sequence_id])
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        sequences[row.sequence_id] += ids
        found[row.doc_id].append((row.start, ids))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(found[i])), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    assert all(len(s) <= 2048 for s in sequences.values())


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_every_stage_takes_effect_from_start_to_end(spark, tmp_path):
    # made-up documents: a copy, a shared passage, an address, toxic ones, and empty and null texts
    shared = words(0, 60)
    texts = {1: words(100, 90), 2: words(100, 90), 3: f"{shared} {words(300, 80)}", 4: f"{words(500, 80)} {shared}", 5: "mail ann@example.com now " + words(700, 40), 6: "", 7: None}
    texts |= {i: f"{words(1000 * i, 20)} gronk {words(1000 * i + 20, 20)}" for i in range(10, 30)}
    texts |= {i: words(1000 * i, 40) for i in range(30, 60)}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i >= 30), int(i < 30)) for i in range(10, 60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    kept, before = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = stage(spark, before, str(tmp_path))
        assert before.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in before.collect()}
    assert kept["toxicity"] == {i: t for i, t in texts.items() if not 10 <= i < 30}
    assert kept["toxicity"].keys() - kept["near duplicates"].keys() == {2, 7}
    assert kept["repeated passages"][4] == words(500, 80) and kept["repeated passages"][3] == texts[3]
    assert "ann@" not in kept["personal data"][5] and "@example.com" in kept["personal data"][5]

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept["personal data"].keys()


def test_stages_accept_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
