"""Secret scans: the fixed patterns against a plain search, the character models on held-out strings."""

import random
import re

from paddock.llm.secrets import STRING, find_secrets, fit, pattern_spans, random_strings, ratio, strings_beside
from tests.llm.rows import ODD, documents, prose

ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_search(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_spans(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(8)
    pieces = [
        "password=", "PassWord : '", "api_key\":\"", "APIKEY =", "ſecret=", "toKen=", "AKIA", "AKIA" + "Q7" * 8, "deadbeef" * 3, "0123456789abcde",
        "0123456789abcdef", "abcDEF123+/=", "longer-value_12.34", "é", " ", "\n", "'", '"', "=", "hunter2",
    ]
    texts = [*ODD, *("".join(rng.choices(pieces, k=12)) for _ in range(2000))]
    texts += [f"{a}_{b}_{c}_handler" for a in ("request", "schema", "worker") for b in ("update", "count", "filter") for c in ("table", "stream", "window")]
    secret = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789", k=40))
    texts.append(f"look {secret} here, at internationalization_of_applications")
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [s for s in rows[(i * 7919) % 100_003] if s[0] != "random"] == plain_search(text), repr(text)
    assert rows[((len(texts) - 1) * 7919) % 100_003] == [("random", 5, 45)]


def test_models_tell_random_strings_from_identifiers():
    rng = random.Random(1)

    def name():
        return rng.choice("_-").join(prose(rng, 1, 30)[:1] + rng.choice(["request", "handler", "count", "schema", "update"]) for _ in range(4))

    model = fit([*((name(), 0) for _ in range(2000)), *random_strings(2000)])
    assert sum(ratio(model, s) > 0 for s, _ in random_strings(500, seed=77)) >= 490
    assert sum(ratio(model, name()) > 0 for _ in range(500)) <= 5


def test_strings_beside_spans():
    rng = random.Random(3)
    pieces = ["token=", "deadbeef" * 3, "AKIA" + "Q7" * 8, "plain_identifier_of_code", " ", ".", "+", "abcdefgh-ijklmnop"]  # made up
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=15))
        spans = pattern_spans(text)
        expected = [(m.span(), any(a < m.end() and m.start() < b for _, a, b in spans)) for m in STRING.finditer(text)]
        assert [(m.span(), touched) for m, touched in strings_beside(text, spans)] == expected


def test_a_text_of_very_many_hashes(spark):
    """Hashes made up for the test; comparing each string with each span would take hours."""
    text = " ".join(f"{i:040x}" for i in range(100_000))
    (row,) = find_secrets(documents(spark, [text]), fit(random_strings(100))).collect()
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("hex", 41 * i, 41 * i + 40) for i in range(100_000)]
