"""The filter audit against a plain one that applies every order to every document."""

import random
import re
from itertools import permutations

from fleetlens.llm import filter_audit


def failed_filters(docs, doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    return {name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, _ in docs)}.items() if fails}


def plain_audit(docs, labels):
    rows = []
    failed = [(failed_filters(docs, i, text), part or "", labels.get(i, (0, 0))) for i, text, part in docs]
    for part in {part for _, part, _ in failed}:
        own, shapley = [(f, label) for f, p, label in failed if p == part], dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = own
            for n, name in enumerate(order, 1):
                removed = [label for f, label in left if name in f]
                left = [(f, label) for f, label in left if name not in f]
                shapley[name] += len(removed)
                steps.append((name, (part, "".join(order), n, len(left), len(removed), sum(name in f for f, _ in own) - len(removed),
                                     sum(f == {name} for f, _ in own), sum(q == 1 for q, _ in removed), sum(t == 1 for _, t in removed))))
        rows += [(*row, shapley[name]) for name, row in steps]
    return rows


def run(spark, docs, labels, folder):
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    totals = filter_audit.store_failures(frame, folder)
    failures = {f: filter_audit.read_if_present(spark, f"{folder}/filter={f}", "id long, row long, part string") for f in "ABCDE"}
    return filter_audit.audit_filters(failures, totals, labels)


def test_audit_equals_applying_every_order(spark, tmp_path):
    pick = random.Random(2)
    texts = [None, "", " \t\x0b", *(" ".join(pick.choices(words, k=pick.randrange(80, 130))) + mark for words in (
        [f"w{n}" for n in range(2000)], [f"W{n}" for n in range(60)], ["Up", "DOWN", *"abcdefgh"], [f"é{n} x" for n in range(900)])
        for mark in ("", "#", "|", " end") for _ in range(4))]
    docs = [(i, pick.choice(texts), pick.choice(["en", "de", "", None])) for i in pick.sample(range(1000), 220)]
    docs += [docs[0], docs[0], (None, texts[5], "en"), (None, None, "xx"), (2000, "fine " + " ".join(f"v{n}" for n in range(120)), "only good")]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i, *_ in docs if i is not None and pick.random() < 0.5}
    frame = spark.createDataFrame([(i, *label) for i, label in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    out = run(spark, docs, frame, str(tmp_path / "failing"))
    assert out.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 600 * 5 and sorted(rows) == sorted(plain_audit(docs, labels))


def test_no_documents_give_no_parts(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert run(spark, [], labels, str(tmp_path / "none")).count() == 0
