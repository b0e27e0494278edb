"""License notices planted in texts, and the alignment behind them."""

import random

from paddock.llm.licenses import TEMPLATES, Scanner, find_licenses, patience
from tests.llm.rows import ODD, documents, prose


def test_alignment_pairs_equal_words_in_order():
    rng = random.Random(4)
    for _ in range(500):
        a, b = (rng.choices("abcdefgh", k=rng.randrange(12)) for _ in range(2))
        pairs = patience(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
    assert patience(list("abcxd"), list("abycd")) == [(0, 0), (1, 1), (2, 3), (4, 4)]


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(5)
    texts, want = [*ODD, *(prose(rng, 300) for _ in range(50))], {}
    for name, notice in TEMPLATES.items():
        for held in (notice, "// " + notice.upper().replace("\n", "\n// ")):
            before = prose(rng, rng.randrange(1, 200)) + " "
            want[len(texts)] = (name, len(before), len(before) + len(held))
            texts.append(before + held + " " + prose(rng, 20))
    got = {r.doc_id: r.notices for r in find_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        notices = got[(i * 7919) % 100_003]
        if i not in want:
            assert notices == [], text
            continue
        name, start, end = want[i]
        assert any(n.license == name and n.coverage == 1 and start <= n.start <= start + 3 and end - 2 <= n.end <= end for n in notices), (name, notices)


def test_licenses_that_differ_in_a_word_are_told_apart():
    scanner = Scanner(TEMPLATES, 0.8)

    def named(text):
        return [n["license"].split()[0] for n in scanner.scan(text)]

    gpl, bsd = TEMPLATES["GPL-3.0 header"], TEMPLATES["BSD-3-Clause"]
    assert named("Released under the MIT License.") == ["MIT"]
    assert named("Released under the Apache License.") == []
    assert named("Released under the Example License.") == []
    assert named("Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0! Licensed under CC BY-SA 4.0") == ["CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0"]
    assert named("Licensed under CC BY-ND 4.0.") == []
    assert named(gpl + " x " + gpl.replace("version 3", "version 2") + " y " + gpl.replace("General", "Lesser General")) == ["GPL-3.0", "GPL-2.0", "LGPL-3.0"]
    assert named(gpl.replace("General", "Affero General")) == []
    assert named(bsd) == ["BSD-3-Clause"] and named(bsd[: bsd.index(" Neither")]) == ["BSD-2-Clause"]
    assert named("Licensed under the Apache License, Version 2.0.") == ["Apache-2.0"] == named(TEMPLATES["Apache-2.0 header"])
