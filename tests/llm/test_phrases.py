import random
import re
from collections import Counter

from paddock.llm.phrases import collocations
from tests.llm.rows import ODD

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plainly(rows, least, share, top):
    """The same phrases, counted in one dictionary for each language."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and n >= least and 100 * n >= share * a for q, n in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def frame(spark, rows):
    docs = [(i, lang, text, 7) for i, (lang, text) in enumerate(rows)]
    return spark.createDataFrame(docs, "doc_id long, lang string, text string, n long").repartition(3)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(5)
    words = ["New", "york", "CITY", "ıs", "é", "of", "the", "a", "b-c", "İ", "\x1cx", "x\xa0y"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n", "\v"]) for _ in range(rng.randrange(60))) for _ in range(120)]
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in [*texts, *texts[:20], *ODD]]
    for least, share, top in ((3, 50, 2_000), (2, 100, 7)):
        found = collocations(frame(spark, rows), least, share, top)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect())) == plainly(rows, least, share, top)


def test_very_long_texts_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.phrases.SHARD", 4_000)
    monkeypatch.setattr("paddock.llm.phrases.RANGE", 20_000)
    rng = random.Random(6)
    long = " ".join(rng.choice(["in fact", "on", "the other", "hand", "so."]) for _ in range(30_000))
    rows = [("en", long), ("en", "in fact " * 9_000), ("fr", "so.")]
    assert sorted(map(tuple, collocations(frame(spark, rows)).collect())) == plainly(rows, 10, 50, 2_000)


def test_no_documents_give_no_phrases(spark):
    assert collocations(frame(spark, [("en", "a b")]).where("doc_id < 0")).collect() == []
    assert collocations(frame(spark, [(None, None)])).collect() == []
