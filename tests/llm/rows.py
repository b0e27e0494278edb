"""Small texts made up for the tests, odd ones among them."""

import random

#: Made-up texts with what real tables hold now and then.
ODD = [
    None, "", " ", "\n\t ", "one", "two words", "a b c d e", "A  B\tC\nD e", "x" * 3000, "aaaa " * 400,
    "naïve café ИВАН İstanbul ß ﬁ é", " no-break spaces　here", "emoji 👩‍👩‍👧 don't DON'T it's 'quoted' (x) <|endoftext|>", "\x00\x01\x7f",
]


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary):x}{'aeiou'[rng.randrange(5)]}" for _ in range(words))


def documents(spark, texts, source=None):
    """Rows of (doc_id, text, lang, source, n_chars); ids leave gaps and are not in order."""
    rows = [((i * 7919) % 100_003, t, "en", source(i) if source else "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3)


def components(n: int, links) -> list[int]:
    """The smallest member that each of 0 .. n - 1 can reach."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least
