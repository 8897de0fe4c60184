"""Ranked search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from fleetlens.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, best):
    held = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    count, length = len(held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, found in held:
            m = 75 + 25 * sum(found.values()) * count // length
            scores.append((sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1)))
                * (10 ** 9 * found[t] // (1000 * found[t] + 12 * m)) for t in terms(text) if t in found), doc))
        ranked = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1] is None, s[1]))
        rows += [(item, n, doc, score) for n, (score, doc) in enumerate(ranked[:best], 1)]
    return rows


def in_order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_cells, bundle_chars", [(250_000, 1_000_000), (100, 60)])
def test_ranking_equals_the_plain_one(spark, block_cells, bundle_chars):
    pick = random.Random(5)
    words = ["The", "the", "of", "É", "é", "naïve", "x-ray", "漢字", "a1", "B_2", *(f"w{n}" for n in range(60))]
    docs = [(n, " ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=pick.randrange(60))))
            for n in range(300)]
    docs += [(n, "the same rare words w59 w58") for n in range(300, 340)]
    docs += [(400, None), (401, ""), (402, "\t-_!"), (403, "w59 " * 5000), (None, "w57 w59"), (7, "w57 w56")]
    items = [(n, " ".join(pick.choices(words, k=pick.randrange(1, 9)))) for n in range(12)]
    items += [(20, None), (21, "nothing known"), (22, "w59 W59, w58"), (22, "the")]
    out = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", ranked_search.F.lit("own")),
        spark.createDataFrame(items, "item_id long, text string"), best=7,
        block_cells=block_cells, bundle_chars=bundle_chars)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert in_order(map(tuple, out.collect())) == in_order(plain_ranking(docs, items, 7))


def test_ranking_of_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "one two"), ("c", "three")], "name string, body string")
    items = spark.createDataFrame([("q", "one"), ("r", "none")], "item_id string, text string")
    out = ranked_search.rank_documents(docs, items, "name", "body")
    assert [(r.item_id, r["rank"], r.name) for r in out.orderBy("rank").collect()] == [("q", 1, "a"), ("q", 2, "b")]
    for left, right in ((docs.where("false"), items), (docs, items.where("false"))):
        assert ranked_search.rank_documents(left, right, "name", "body").count() == 0
