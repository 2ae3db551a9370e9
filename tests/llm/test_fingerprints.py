"""Fingerprints: equal substrings parse alike, and likeness follows what two texts share."""

import numpy as np
import pyarrow as pa

from dexlens.llm import fingerprints as own
from dexlens.llm.fingerprints import SLOTS, compare_fingerprints, fingerprint_texts, fingerprints, likeness, parse_level
from dexlens.llm.words import byte_values


def parsed(data, levels):
    """The phrases of a byte string after some levels, as (name, first byte, end)."""
    names, first = byte_values(np.frombuffer(data, dtype=np.uint8)), np.zeros(len(data), dtype=bool)
    first[0] = True
    for _ in range(levels):
        names, first = parse_level(names, first)
    return set(names.tolist())


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("etaoinshrdlu"), draw.integers(2, 9))) for _ in range(n))


def test_equal_substrings_share_their_inner_phrases():
    shared = prose(1, 800).encode()
    a, b = b"xy" + shared, prose(2, 5).encode() + shared + b"end"
    for levels in (1, 2, 3, 4):
        one, other = parsed(a, levels), parsed(b, levels)
        assert len(one ^ other) <= 60, levels


def test_every_level_shortens_a_text():
    for data in (b"a", b"ab", b"abc", b"aaaa", b"abababab" * 50, bytes(range(256)), b"a" * 10_000):
        names, first = byte_values(np.frombuffer(data, dtype=np.uint8)), np.arange(len(data)) == 0
        while len(names) > 1:
            shorter, first = parse_level(names, first)
            assert len(shorter) < len(names)
            names = shorter


def test_texts_parse_alike_alone_together_and_in_windows(monkeypatch, documents):
    texts = [text for _, text, _ in documents]
    together = fingerprints(pa.array(texts, pa.string()))
    alone = np.concatenate([fingerprints(pa.array([text], pa.string())) for text in texts])
    monkeypatch.setattr(own, "_WINDOW", 50)
    assert (together == alone).all()
    assert (together == fingerprints(pa.array(texts, pa.string()))).all()


def test_likeness_estimates_shared_phrases():
    found = []
    for seed in range(20):
        a, b = prose(seed, 600), prose(100 + seed, 600)
        half = a[: len(a) // 2] + b[len(b) // 2 :]
        prints = fingerprints(pa.array([a, a, half, b]))
        same, shared, other = likeness(np.repeat(prints[:1], 3, axis=0), prints[1:])
        assert same == 1 and other < 0.05
        found.append(shared)
    # Half of each text is shared: a third of all phrases.
    assert abs(np.mean(found) - 1 / 3) < 0.05


def test_columns_and_odd_rows(spark):
    rows = [(1, None, ""), (2, "", "a"), (3, "same text", "same text"), (3, "same text", None)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, other string, print string")
    marked = fingerprint_texts(df, {"text": "print", "other": "other_print"})
    assert marked.columns == ["doc_id", "print", "other_print"]
    found = compare_fingerprints(marked, {"near": ("print", "other_print")}).orderBy("doc_id", "near").collect()
    assert [r.near for r in found] == [1.0, 0.0, 0.0, 1.0]
    assert found[0].print == "00" * SLOTS
    assert len({r.print for r in found[2:]}) == 1


def test_no_rows(empty):
    assert fingerprint_texts(empty, {"text": "print"}).count() == 0
