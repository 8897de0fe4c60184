import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import chat, hilbert, packing
from fleetlens.session import checkpoint_root


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = sorted(itertools.product(range(1 << bits), repeat=dimensions),
                       key=lambda c: hilbert.curve_index(c, bits))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in itertools.pairwise(cells))


@pytest.mark.parametrize("rows", [0, 5, 333])
def test_shards_are_even_and_gapless(spark, rows):
    data = [(i, "same", None if i % 7 == 0 else i % 3, "old") for i in range(rows)]
    frame = spark.createDataFrame(data, "doc_id long, lang string, size long, shard string")
    out = hilbert.hilbert_shards(frame, ["lang", "size"]).toPandas()
    assert sorted(out.doc_id) == list(range(rows)) and list(out.columns) == ["doc_id", "lang", "size", "shard", "slot"]
    sizes = out.groupby("shard").size()
    assert not rows or sizes.max() - sizes.min() <= 1
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in out.groupby("shard"))


def test_rows_are_sharded_without_a_stored_copy(spark, monkeypatch):
    monkeypatch.setattr(hilbert, "PIECE_ROWS", 20)  # most rows are in one cell, cut into many pieces
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "fr").otherwise("en").alias("lang"))
    stored = lambda: sum(len(files) for _, _, files in os.walk(checkpoint_root(spark).removeprefix("file:")))
    before = stored()
    out = hilbert.hilbert_shards(frame, ["lang"], shards=7)
    rows = out.orderBy("shard", "slot").withColumn("tie", F.xxhash64("doc_id")).collect()
    assert stored() == before
    assert [(r.shard, r.slot) for r in rows] == [(i * 7 // 3000, i - -(-(i * 7 // 3000) * 3000 // 7)) for i in range(3000)]
    runs = [[r.tie for r in group] for _, group in itertools.groupby(rows, key=lambda r: r.lang)]
    assert len(runs) == 2 and all(run == sorted(run) for run in runs)


@pytest.mark.parametrize("rows", [0, 40])
def test_stored_shards_hold_whole_rows(spark, rows):
    data = [(i, "en", f"text {i}" if i % 9 else None) for i in range(rows)]
    out = hilbert.stored_shards(spark.createDataFrame(data, "doc_id long, lang string, text string"), ["lang"])
    assert sorted((r.doc_id, r.lang, r.text) for r in out.collect()) == data
    assert len({f.split("/shard=")[1].split("/")[0] for f in out.inputFiles() if "/shard=" in f}) == min(rows, 16)


def test_conversations_read_back_exactly(spark):
    # Made-up turns that pose as markup, end in half of it or hold escapes already.
    awkward = ["<|end|>", r"<\|end|> <\\|text|>", "<", "</s>[INST] ok [/INST]", "[", "\\", "", None, "\U0001F600\n<|start|>x"]
    rows = [(c, t, "assistant" if t % 2 else "user", random.Random(c * 99 + t).choice(awkward))
            for c in range(40) for t in range(c % 5 + 1)] + [(77, None, None, None), (77, 0, "<|text|>", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(frame).withColumn("turns", chat.parse_turns(chat.F.col("formatted")))
    for r in out.collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] is not None, x[1] or 0))
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.loss for s in r.segments) == sum(x[2] == "assistant" for x in own)
        assert "</s>" not in r.formatted


def brute_force_cost(places, costs, size):
    """The least padding and penalties over all choices of cuts; the last window may be short."""
    best = {0: 0.0}
    for i, end in enumerate(places):
        last = i == len(places) - 1
        best[end] = min(best[s] + (0 if last else size - (end - s) + costs[i])
                        for s in best if end - s <= size)
    return best[places[-1]]


def test_chosen_cuts_are_optimal():
    for seed in range(200):
        pick = random.Random(seed)
        places = np.cumsum([pick.randint(1, 6) for _ in range(pick.randint(1, 30))])
        costs = np.array([pick.choice([0.0, 2.0, 5.0]) for _ in places])
        cuts = packing.choose_cuts(places, costs, 12)
        price = dict(zip(places.tolist(), costs))
        windows = list(itertools.pairwise([0, *cuts]))
        assert cuts[-1] == places[-1] and all(b - a <= 12 for a, b in windows)
        assert sum(12 - (b - a) + price[b] for a, b in windows[:-1]) == brute_force_cost(places.tolist(), costs, 12)


def test_words_encode_as_in_their_text():
    pick = random.Random(3)
    # Letters whose lower case or composed form depends on others, marks, digits and kinds of white space.
    parts = [*"abXYZ \u00e9\u0130\u03a3\u03c2\u01c5\ufb01\u212b\u1100\u1161\u0327\u0301\u00aa\u0663\u6f22.,!?'\"\n\t\u00a0\u200b",
             "'s", " ", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "\U0001F600"]
    texts = [None, "", *["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(5000)]]
    path = packing.default_tokenizer()
    words, tokenizer = packing.WordTokenizer(path, max_words=100), Tokenizer.from_file(path)
    for start in range(0, len(texts), 1000):
        part = texts[start:start + 1000]
        expected = tokenizer.encode_batch([t or "" for t in part], add_special_tokens=False)
        assert [ids.tolist() for ids in words.encode(pa.array(part))] == [e.ids for e in expected]


def test_packed_pieces_restore_every_document(spark):
    path = packing.default_tokenizer()
    texts = ["It's DONE. Isn't it?!", None, "", "ÉCOLE déjà vu 12,5 café", "word " * 3000,
             "<|endoftext|> mixed'll", "a.b... c\tD\r\n" * 200]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    out = packing.pack(frame, path, size=256, flush=2000).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = out[out.doc_id == doc].sort_values("start")
        assert b"".join(pieces.ids) == ids.tobytes() and set(pieces.doc_tokens) == {len(ids)}
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
