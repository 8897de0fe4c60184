import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import common_keys, decontamination, html_text, line_dedup, near_dedup, quality, secret_scan, version_sketch

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def docs(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, slot string")


def test_near_duplicate_groups_match_brute_force(spark):
    base = prose(1, 300).split()
    near = [" ".join(base[:i] + [WORDS[i % 50]] + base[i + 1:]) for i in range(0, 200, 4)]
    texts = [None, "", " \t ", "One", "one", *near, *near[:3], *[prose(s, 40) for s in range(2, 60)]]
    rows = near_dedup.near_duplicate_groups(docs(spark, texts), shard_size=8).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    assert prints == {i: near_dedup.simhash(t, 4) for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and root[b] < root[a]:
                    root[a], changed = root[b], True
    assert {r.doc_id: r.component_id for r in rows} == root
    kept = near_dedup.drop_near_duplicates(docs(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(root.values()) and kept.columns == ["doc_id", "text", "slot"]


def test_small_tiles_share_one_search(monkeypatch):
    pick = random.Random(7)
    rows, starts, linked = [], [], set()
    for number in range(60):
        size, halves = pick.choice([1, 2, 3, 5, 9, 100]), number % 3 == 0
        base = pick.getrandbits(63)
        prints = pick.sample(sorted({base ^ 1 << a ^ 1 << b ^ 1 << c for a in range(0, 63, 4)
                                     for b in range(1, 63, 5) for c in range(2, 63, 7)}), size)
        tile = [(fp, not halves or pick.random() < 0.5) for fp in prints]
        root = {fp: fp for fp in prints}
        near = [(a, b) for a, at_home in tile for b, b_at_home in tile
                if (a ^ b).bit_count() <= 4 and (size == 2 or at_home != b_at_home or all(home for _, home in tile))]
        while closer := [(a, b) for a, b in near if root[b] < root[a]]:
            for a, b in closer:
                root[a] = min(root[a], root[b])
        linked |= {(a, b) for a, b in root.items() if a != b}
        starts.append(len(rows))
        rows += tile
    trees = []
    monkeypatch.setattr(near_dedup, "BKTree", lambda *args, tree=near_dedup.BKTree: trees.append(args) or tree(*args))
    found = pd.concat(near_dedup._of_tiles(pd.DataFrame(rows, columns=["fp", "home"]), np.array(starts), 4))
    assert set(zip(found.a.tolist(), found.b.tolist())) == linked and linked
    large = sum(end - start > near_dedup.SMALL_TILE for start, end in zip(starts, [*starts[1:], len(rows)]))
    assert len(trees) == large + 1


def test_near_duplicates_keep_repeated_rows_and_null_ids(spark):
    text = prose(1, 50)
    rows = [(3, text), (3, text), (None, text), (5, text), (None, prose(2, 50)), (6, None), (7, "")]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {
        (3, 3): 2, (None, 3): 1, (5, 3): 1, (None, None): 1, (6, 6): 1, (7, 6): 1}


def test_passages_are_found_whatever_surrounds_them(spark):
    items = {1: prose(100, 40), 2: prose(101, 25), 3: "three short words", 4: None, 5: ""}
    changed = items[1].split()
    changed[0] = "other"
    texts = [prose(1, 500) + " " + items[1] + "\n" + prose(2, 500), items[2].upper(), " ".join(changed),
             " ".join(items[1].split()[:15]), prose(3, 800), None, "", "say three  short words now", items[2]]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for slice_chars in (8_000_000, 200):  # one pass, and several
        found = decontamination.find_passages(docs(spark, texts), bench, slice_chars=slice_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 2), (2, 1), (7, 3), (8, 2)}
    assert {r.doc_id: r.start_word for r in found}[0] == 500
    left = decontamination.drop_contaminated(docs(spark, texts), bench)
    assert {r.doc_id for r in left.collect()} == {3, 4, 5, 6}


def test_near_copies_of_repeated_and_related_items_are_found(spark):
    stem = prose(50, 40)
    items = [prose(51, 50)] * 4 + [f"{stem} {prose(60 + i, 10)}" for i in range(8)]
    words, related = items[0].split(), items[4].split()
    words[20], related[45] = "other", "other"
    texts = [f"{prose(1, 100)} {' '.join(words)} {prose(2, 100)}", " ".join(related)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [{(r.doc_id, r.item_id, r.similarity) for r in decontamination.find_passages(
        docs(spark, texts), bench, slice_chars=chars).collect()} for chars in (8_000_000, 1000)]
    assert found[0] == found[1] and {f[:2] for f in found[0]} == {(0, 0), (0, 1), (0, 2), (0, 3), (1, 4)}


def test_hamming_index_finds_all_within_radius():
    pick = random.Random(5)
    index = decontamination.HammingIndex(6)
    held = [pick.getrandbits(64) for _ in range(200)]
    for i, fingerprint in enumerate(held):
        index.add(fingerprint, i)
    for _ in range(300):
        near = held[pick.randrange(200)]
        for bit in pick.sample(range(64), pick.randrange(10)):
            near ^= 1 << bit
        assert index.within(near) == {i for i, f in enumerate(held) if (f ^ near).bit_count() <= 6}


def test_recurring_line_templates_stay_once(spark):
    notice = "Copyright 2019 Example Press all rights reserved under the usual terms here"
    long = prose(7, 30)
    texts = [f"{long}\n{notice}\nEnd.", f"{prose(8, 30)}\n{notice.replace('2019', '2024')}\nEnd.",
             f"{long}\nEnd.", None, "", "End.", f"{notice}\n{notice}\nMine only"]
    out = {r.doc_id: r for r in line_dedup.dedup_lines(docs(spark, texts)).collect()}
    assert out[0].text == texts[0] and out[0].dropped_lines == 0 and out[0].slot == "kept"
    assert out[1].text == f"{prose(8, 30)}\nEnd." and out[1].dropped_lines == 1
    assert out[2].text == ""  # nothing but repeats is left, so the short line goes too
    assert (out[3].text, out[4].text, out[5].text) == (None, "", "End.")
    assert out[6].text == "Mine only"


def test_short_and_unspaced_lines_recur_too(spark):
    tabs, run = "\t".join(prose(9, 12).split()), "\u7248\u6743\u6240\u6709\u8bf7\u52ff\u8f6c\u8f7d"
    names = ["Anna", "Bela", "Cleo", "Dora", "Emil", "Finn"]
    texts = [f"{prose(i, 30)}\nAll rights reserved.\n{i + 40}\nThis page was by {name}" for i, name in enumerate(names)]
    texts += [f"{prose(10, 30)}\n{tabs}\n{run}2019\nSo it ends.", f"{prose(11, 30)}\n{tabs}\n{run}2024\nSo it ends.\n\t"]
    out = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs(spark, texts)).collect()}
    assert out[0] == texts[0] and out[6] == texts[6]
    assert [out[i] for i in range(1, 6)] == [f"{prose(i, 30)}\n{i + 40}" for i in range(1, 6)]
    assert out[7] == f"{prose(11, 30)}\nSo it ends.\n\t"  # two documents are too few for a line this short


def test_a_line_in_nearly_all_documents_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        # Made-up notice; every 50th document lacks it.
        notice = F.when(F.col("id") % 50 != 0, "all rights of this page are reserved by us\n").otherwise("")
        rows = spark.range(0, 100_000, 1, 8).select(
            F.col("id").alias("doc_id"), F.concat(notice, F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")).alias("text"))
        dropped = line_dedup.dedup_lines(rows).agg(F.sum("dropped_lines"))
        assert dropped.first()[0] == 98_000 - 1
        dropped.collect()
        assert "skew=true" in dropped._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_quality_model_separates_held_out_documents(spark):
    texts = [prose(i, 60).capitalize() + "." if i % 2 else "### ".join(prose(i, 60).split()) for i in range(240)]
    frame = docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)] + [(999, None)], "doc_id long, quality int")
    scored = quality.score_documents(frame, labels)
    rows = scored.where(quality.held_out()).where("doc_id < 240").collect()
    assert len(rows) > 20 and all((r.score >= quality.THRESHOLD) == (r.doc_id % 2 == 1) for r in rows)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    own = frame.withColumn("score", F.lit(7.5))
    good = quality.drop_low_quality(own, labels)
    assert good.columns == own.columns and {r.score for r in good.collect()} == {7.5}
    alone = quality.fit_quality(frame, labels.where("quality = 1"))
    assert not alone.rules and alone.intercept > 0


def test_pages_keep_the_article_alone():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body class='has-sidebar'>"
            "<nav><a href=x>Home</a></nav><div class=ad>Buy &amp; save</div><article><h1>Head</h1><p>One &amp; "
            "two<br>lines<p>Of.<p><b>Open <i>tags</i><form>Sign <input></form></article>"
            "<section id='comments'><p>First!</p></section><footer>&copy; me</footer>")
    assert html_text.main_text(page) == "Head One & two lines Of. Open tags"
    assert html_text.main_text(None) == html_text.main_text("") == ""
    assert html_text.main_text("a < b") == "a < b"
    long = "This is the text of the page and it goes on for a while with many of the usual words in it."
    plain = f"<div><a href=1>One</a> <a href=2>Two</a></div><p>Short title</p><p>{long}</p><p>{long}</p><p>So.</p>"
    assert html_text.main_text(plain) == f"Short title {long} {long} So."


def test_an_article_element_is_one_signal_among_others():
    long = "This is the text of the page and it goes on for a while with many of the usual words in it."
    comment = "<article class=comment><p>First!</p></article>"
    assert html_text.main_text(f"<div>{long}</div><div>{long}</div>{comment}") == f"{long} {long}"
    links = "<ul><li><a href=1>Other story</a></li><li><a href=2>One more</a></li></ul>"
    page = f"<div>Shop</div><article><h1><a href=0>Title</a></h1><p>{long}</p><p>So.</p>{links}</article>"
    assert html_text.main_text(page) == f"Title {long} So."
    assert html_text.main_text(f"<div>{long} {long}</div><article><p>Short.</p></article>") == f"{long} {long} Short."
    foreign = "<article><p>\u6f22\u5b57</p><p><a href=1>\u6f22</a></p></article>"
    assert html_text.main_text(f"<nav>Home</nav>{foreign}") == "\u6f22\u5b57"


def test_articles_in_any_language_and_wrapper_are_kept():
    english = "This is the text of the page and it goes on for a while with many of the usual words in it."
    russian = "\u042d\u0442\u043e \u0434\u043b\u0438\u043d\u043d\u044b\u0439 \u0442\u0435\u043a\u0441\u0442 \u0441\u0442\u0430\u0442\u044c\u0438. " * 12
    chinese = "\u8fd9\u662f\u4e00\u7bc7\u5f88\u957f\u7684\u6587\u7ae0\u3002" * 30
    menu = "<ul class=menu><li><a href=1>Home</a><li><a href=2>News</a></ul>"
    for text in (english, russian.strip(), chinese):
        pages = [f"{menu}<div>{text}</div>", f"{menu}<div>{text}</div><p>{text}</p>",
                 f"<div class='layout sidebar-right'>{menu}<div>{text}</div></div>", f"<div class=social-science><p>{text}</p></div>",
                 f"<form id=page>{menu}<article><p>{text}</p></article><input></form>",
                 f"<form>{menu}<p>{text}</p><div class=cookies>We use cookies.</div></form>",
                 f"<div class=has-comments><div class='site-footer-fixed'><main>{text}</main></div></div>"]
        for page in pages:
            assert html_text.main_text(page) in (text, f"{text} {text}"), page
    # Comments stay out, however long they are, and so does what no reader sees.
    comments = f"<div id=comments><article class=comment>{english * 9}</article></div>"
    assert html_text.main_text(f"<main><p>{english}</p></main>{comments}") == english
    unseen = f"<div hidden>{english}</div><p style='color:red; display: none'>{english}</p><div title='hidden text'>{english}</div>"
    assert html_text.main_text(unseen) == english


def test_icons_and_formulas_leave_the_text_around_them():
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
               "<annotation encoding='application/x-tex'>x=\\frac12</annotation></semantics></math>")
    page = (f"<article><p>One <svg class='icon'/>two <svg/>three.</p><p>Where {formula}, stop.</p>"
            "<p>Four <svg><text>hidden</text></svg>five <math/>six.</p></article>")
    assert html_text.main_text(page) == "One two three. Where x = 1 2 , stop. Four five six."


def test_only_unseen_contents_are_scanned(spark, tmp_path):
    # Made-up secrets.
    key, run = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    texts = [f"\U0001F511 Token: '{run}' {key}", None, "", f"\U0001F511 Token: '{run}' {key}", "token=abc password = hunter22"]
    ledger = str(tmp_path / "ledger")
    out = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings]
           for r in secret_scan.scan_versions(docs(spark, texts), ledger).collect()}
    text = texts[0]
    assert out[0] == out[3] == [("assign", 2, 2 + 8 + len(run)), ("hex", text.index(run), text.index(run) + 32),
                                ("access", text.index(key), len(text))]
    assert out[1] == out[2] == [] and out[4] == [("assign", 10, 29)]
    assert spark.read.parquet(ledger).count() == 3
    secret_scan.scan_versions(docs(spark, [*texts, "new"]), ledger)
    assert spark.read.parquet(ledger).count() == 4


def phrase_counts(text):
    return Counter(re.findall(r".*?[dns.,;:!?|#] |.*\n|.+", text))


def test_sketches_recover_every_difference(spark):
    sizes = [0, 1, 3, 40, 400, 9000]
    texts = [prose(1, n // 2) + "\n" + prose(2, n - n // 2) for n in sizes]
    edited = [prose(1, n // 2) + "\n" + prose(3, n - n // 2) for n in sizes]
    changed = spark.createDataFrame(list(enumerate(edited)), "doc_id long, edited string")
    frame = docs(spark, texts).join(changed, "doc_id").repartition(1)
    for row in version_sketch.compare_versions(frame, "text", ["edited", "text"]).collect():
        one, other = phrase_counts(row.text), phrase_counts(row.edited)
        found, same = row.sketch.versions
        assert len(set(found.removed)) == len(found.removed) == (one - other).total()
        assert len(set(found.added)) == len(found.added) == (other - one).total()
        assert found.likeness == pytest.approx(2 * (one & other).total() / (one.total() + other.total()))
        assert (same.likeness, same.removed, same.added) == (1.0, [], [])
        assert same.fingerprint == row.sketch.fingerprint != found.fingerprint or one == other


def test_compared_versions(spark):
    frame = docs(spark, [prose(1, 200), None, ""]).withColumn("same", F.col("text")).withColumn("none", F.lit(""))
    rows = version_sketch.compare_versions(frame, "text", ["same", "none"]).orderBy("doc_id").collect()
    assert [[v.likeness for v in r.sketch.versions] for r in rows] == [[1.0, 0.0], [1.0, 1.0], [1.0, 1.0]]


def test_an_edit_changes_only_the_pieces_around_it(spark):
    pick = random.Random(8)
    unspaced = "".join(chr(pick.randrange(0x4e00, 0x9000)) for _ in range(3000))
    letters = "".join(pick.choices("acgt", k=9000))
    texts = [unspaced, letters, prose(1, 2000), "same", ""]
    edited = ["\u4e00" + unspaced, letters[:4000] + "g" + letters[4000:], prose(1, 2000) + " more.", "same", ""]
    frame = spark.createDataFrame(list(zip(range(5), texts, edited, [*texts[1:], None])), "doc_id long, text string, edited string, other string")
    out = version_sketch.compare_versions(frame, "text", ["edited", "other"])
    versions = F.col("sketch.versions")
    stored = version_sketch.fingerprint_likeness(F.col("sketch.fingerprint"), versions[0]["fingerprint"])
    other = version_sketch.fingerprint_likeness(F.col("sketch.fingerprint"), versions[1]["fingerprint"])
    rows = out.select("doc_id", versions[0]["likeness"].alias("exact"), stored.alias("stored"), other.alias("other"),
                      version_sketch.fingerprint_likeness(F.lit(None).cast("string"), F.lit("0:")).alias("none")).orderBy("doc_id").collect()
    # A few pieces of a few hundred differ, and the stored fingerprints tell as much as the texts.
    assert all(r.exact > 0.98 and r.stored == pytest.approx(r.exact) and r.none is None for r in rows)
    assert all(r.other < 0.35 for r in rows[:4]) and rows[4].other == 1


def test_common_keys_get_their_values_like_rare_ones(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 2 = 0, 'common', cast(id as string)) as k", "map('a', id) as m")
    per_key = rows.where("id % 5 != 1").groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    found = {r.id: r.first for r in common_keys.join_per_key(rows, per_key, ["k"], "n").select("id", "first").collect()}
    assert found == {i: 0 if i % 2 == 0 else None if i % 5 == 1 else i for i in range(5000)}
