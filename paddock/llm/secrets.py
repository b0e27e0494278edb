"""Find secrets in texts: fixed patterns, and random strings by character models.

Two Markov models of characters, each conditioned on the two before it, are
fitted to labelled strings: one to random strings, one to ordinary identifiers
and words.  A string is reported when its log-likelihood under the first model
exceeds that under the second by a margin for each character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import saved

#: Patterns in the order in which equal starts are listed: kind, pattern, group that is measured, least length.
PATTERNS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
LONG_HEX = re.compile(r"[0-9a-f]{16}[0-9a-f]*")  # the runs of the last pattern that are long enough
KINDS = (*(kind for kind, *_ in PATTERNS), "random")
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODE = np.full(256, len(ALPHABET), dtype=np.int64)
CODE[np.frombuffer(ALPHABET.encode(), dtype=np.uint8)] = np.arange(len(ALPHABET))
SYMBOLS = len(ALPHABET) + 1


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns, as (kind, start, end) in characters, end exclusive."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "access" and "AKIA" not in text:
            continue
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((kind, m.start(), m.end()))
    return found


def strings_beside(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[re.Match, bool]]:
    """Every long string of the text, and whether one of the spans touches it; one pass over both."""
    starts = sorted((a, b) for _, a, b in spans)
    at, reached = 0, 0  # spans that start before the string's end, and the furthest end among them
    for m in STRING.finditer(text):
        while at < len(starts) and starts[at][0] < m.end():
            reached = max(reached, starts[at][1])
            at += 1
        yield m, reached > m.start()


def contexts(text: str) -> np.ndarray:
    """Codes of each character with the two before it; the start counts as a symbol of its own."""
    c = np.concatenate([[len(ALPHABET)] * 2, CODE[np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)]])
    return (c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:]


def fit(strings: Iterable[tuple[str, int]], smoothing: float = 0.5) -> np.ndarray:
    """Log-likelihood ratio of every character after every two, from strings labelled 1 (random) or 0."""
    counts = np.zeros((2, SYMBOLS**3))
    for text, label in strings:
        np.add.at(counts[label], contexts(text), 1)
    counts[0] = np.maximum(counts[0] - 1, 0)  # seen once, it may come from a secret that no pattern knows
    logs = []
    for c in counts.reshape(2, SYMBOLS, SYMBOLS, SYMBOLS):
        single = c.sum(axis=(0, 1)) + smoothing
        pair = c.sum(axis=0) + 20 * single / single.sum()  # rare contexts lean on shorter ones
        triple = c + 5 * (pair / pair.sum(axis=-1, keepdims=True))
        logs.append(np.log(triple / triple.sum(axis=-1, keepdims=True)).ravel())
    return (logs[1] - logs[0]).astype(np.float32)


def ratio(model: np.ndarray, text: str) -> float:
    """Mean log-likelihood ratio for each character: above 0 if the text looks random."""
    return float(model[contexts(text)].mean())


def random_strings(n: int, seed: int = 5) -> list[tuple[str, int]]:
    """``n`` random strings, labelled 1, over the alphabets in which keys are usually written."""
    letters, rng = ALPHABET[:52], np.random.default_rng(seed)
    alphabets = [letters + "0123456789", letters + "0123456789+/", letters[:26] + "234567", letters[26:] + "0123456789", "0123456789abcdef"]
    return [
        ("".join(rng.choice(list(alphabets[i % len(alphabets)]), rng.integers(16, 64))), 1) for i in range(n)
    ]


def labelled_strings(docs: DataFrame, limit: int = 20_000) -> DataFrame:
    """Strings of the texts with a label: 1 in values that a pattern finds, 0 elsewhere.

    Of each label, the ``limit`` strings with the smallest hashes are kept, whatever
    their place in the corpus.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, int] = {}
            for text in batch.column("text"):
                text = text.as_py() or ""
                for m, touched in strings_beside(text, pattern_spans(text)):
                    seen[m.group()] = max(seen.get(m.group(), 0), int(touched))
            yield pa.RecordBatch.from_pydict(
                {"string": pa.array(seen, pa.string()), "label": pa.array(seen.values(), pa.int32())}
            )

    found = saved(docs.select("text").mapInArrow(strings, "string string, label int").distinct(), "labelled-strings")
    parts = [
        found.where(F.col("label") == label).orderBy(F.xxhash64("string"), "string").limit(limit)
        for label in (0, 1)
    ]
    return parts[0].unionByName(parts[1])


def secret_spans(model: np.ndarray, margin: float = 0.5):
    """A column function from texts to arrays of (kind, start, end), in order of start, then kind.

    The fixed patterns' spans are always there; the model adds strings that touch none of
    them.  Null and empty texts give an empty array.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = []
            for text in column:
                text = text.as_py() or ""
                found = pattern_spans(text)
                found += [
                    ("random", *m.span())
                    for m, touched in strings_beside(text, found)
                    if not touched and ratio(model, m.group()) > margin
                ]
                found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            yield pa.array(out, SPANS)

    return spans


def find_secrets(docs: DataFrame, model: np.ndarray | None = None, limit: int = 20_000) -> DataFrame:
    """(doc_id, spans) of every row.

    Without a model, one is fitted to at most ``limit`` strings of each label from these
    texts, and as many random strings.
    """
    if model is None:
        model = fit([*((r.string, r.label) for r in labelled_strings(docs, limit).collect()), *random_strings(limit)])
    return docs.select("doc_id", secret_spans(model)("text").alias("spans"))
