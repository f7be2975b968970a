"""Near-duplicate groups against all pairs compared by hand, on texts made up for the test."""

import random
import re

import numpy as np

from greenledger.llm.components import connected_components
from greenledger.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"{rng.choice('AbCdéf')}{rng.randrange(300)}"
    texts = [None, "", " \n", "one two", "ONE  two", "One two three", "É x", "é x"]
    common = [word() for _ in range(12)]
    for _ in range(25):
        base = common + [word() for _ in range(rng.randrange(5, 200))]
        for _ in range(rng.randrange(1, 12)):
            base = list(base)
            for _ in range(rng.randrange(4)):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    texts += [texts[-1].upper().replace("É", "é")] * 30 + [" ".join(word() for _ in range(20000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)


def test_crowd_that_is_almost_similar_enough(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(300):
        copy = list(base)
        for at in rng.sample(range(400), rng.randrange(8, 22)):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [group for _, group, _ in by_hand(texts)]


def test_large_crowd(spark):
    rng = np.random.default_rng(4)
    n, texts, kept = 2500, [], np.ones((2500, 396), dtype=np.float32)  # kept: shingles left of the common text
    for i in range(n):
        words = [f"w{j}" for j in range(400)]
        for at in rng.choice(400, rng.binomial(400, 0.02), replace=False):
            words[at] = f"x{i}y{at}"
            kept[i, max(0, at - 4) : at + 1] = 0
        texts.append(" ".join(words))
    both = kept @ kept.T
    alike = (100 * both >= 75 * (2 * 396 - both)) | np.eye(n, dtype=bool)
    group = np.arange(n)
    while (least := np.where(alike, group, n).min(axis=1)).tolist() != group.tolist():
        group = least
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(n)] == group.tolist()


def test_odd_rows(spark):
    rows = [(None, "a b c"), (4, "a b c"), (7, "A b  c"), (7, "A b  c"), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (4, 4, True), (7, 4, False), (7, 4, False), (9, 9, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (130, 129), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 131)}
