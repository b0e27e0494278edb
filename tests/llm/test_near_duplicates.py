"""Groups of near-duplicates against a comparison of all pairs of full shingle sets."""

import random

from paddock.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tests.llm.rows import ODD, components, documents, prose


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    texts = [*ODD, *ODD]
    for size in (5, 6, 9, 40, 200):
        for _ in range(6):
            base = prose(rng, size)
            texts += [base, base, base.upper(), edited(rng, base, 1), edited(rng, base, 2), base + " more words", edited(rng, base, size // 30)]
    hub = prose(rng, 120)
    texts += [edited(rng, hub, rng.randrange(1, 4)) for _ in range(500)]  # one band with more members than a cell
    docs = documents(spark, texts)
    ids = [(i * 7919) % 100_003 for i in range(len(texts))]
    order = sorted(range(len(texts)), key=ids.__getitem__)
    sets = [shingle_set(texts[i]) for i in order]
    links = [
        (a, b)
        for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 4 * min(len(sets[a]), len(sets[b])) >= 3 * max(len(sets[a]), len(sets[b]))
        and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = {ids[order[a]]: (len(sets[a]), ids[order[c]], a == c) for a, c in enumerate(components(len(sets), links))}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == want
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == {i for i, (_, _, kept) in want.items() if kept}


def test_empty_table_and_clashing_columns(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (None, "a b c d e f", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    assert near_duplicate_groups(docs.where("false")).count() == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.component for r in kept.collect()} == {"y", "z"}
