"""Boilerplate lines per site, on pages made up for the test."""

import random
from collections import Counter

from greenledger.llm.site_lines import drop_site_lines


def test_matches_counting_by_hand(spark):
    rng = random.Random(2)
    shared = ["menu", "  menu ", "Contact us", "é | ü", "x", "rare"]
    rows = []
    for i in range(400):
        lines = [rng.choice(shared + [f"own {i}", ""] * 4) for _ in range(rng.randrange(7))]
        lines.append(" ".join(f"word{i}x{j}" for j in range(60)))  # so that no page is a near copy of another one
        rows.append((i, rng.choice(["a", "b", None, "tiny"] if i < 8 else ["a", "b", None]), "\n".join(lines), "k"))
    rows.append((400, "a", None, None))
    pages, carry = Counter(r[1] for r in rows), Counter()
    for _, site, text, _ in rows:
        carry.update({(site, x.strip()) for x in (text or "").split("\n") if x.strip()})
    gone = lambda site, x: carry[site, x.strip()] >= 3 and carry[site, x.strip()] > 0.2 * pages[site]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, line string").selectExpr("*", "length(text) n_chars")
    got = drop_site_lines(docs, max_ratio=0.2).collect()
    assert got[0].asDict().keys() == {"doc_id", "source", "text", "line", "n_chars", "lines_removed"} and len(got) == len(rows)
    want = {i: None if t is None else "\n".join(x for x in t.split("\n") if not gone(s, x)) for i, s, t, _ in rows}
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)
    assert any(r.lines_removed for r in got)


def test_copies_of_an_article_are_no_boilerplate(spark):
    rng = random.Random(3)
    article = [" ".join(f"told{i}x{j}" for j in range(20)) for i in range(20)]
    texts = ["\n".join(["Menu", *(" ".join(f"own{i}x{k}x{j}" for j in range(20)) for k in range(5))]) for i in range(60)]
    texts += ["\n".join(["Menu", *article])] * 15
    for i in range(15):
        near = list(article)
        near[rng.randrange(20)] += f" edit{i}"
        texts.append("\n".join(["Menu", *near]))
    docs = spark.createDataFrame([(i if i % 7 else None, "a", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    assert sorted(r.text for r in drop_site_lines(docs).collect()) == sorted(t.removeprefix("Menu\n") for t in texts)


def test_small_site_loses_its_menu(spark):
    own = [" ".join(f"own{i}x{j}" for j in range(30)) for i in range(9)]
    docs = spark.createDataFrame([(i, "a", f"Menu\n{t}") for i, t in enumerate(own)], "doc_id long, source string, text string")
    assert sorted(r.text for r in drop_site_lines(docs).collect()) == own


def test_empty_table(spark):
    assert drop_site_lines(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
