"""The repeated-string marker against counting every window."""

import random

import brute_force

from dexlens.llm import repeats
from dexlens.llm.repeats import build_repeat_table, mark_repeats, match_lengths


def found(df, size):
    import hashlib

    rows = mark_repeats(df, build_repeat_table(df, size=size)).collect()
    return {
        r.doc_id: (len((r.text or "").encode()), sum(s.length for s in r.repeats), len(r.repeats), hashlib.sha256(r.kept).hexdigest())
        for r in rows
    }


def made_up_rows(seed, letters="abé "):
    """Made-up texts that share passages, repeat themselves and overlap in part."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices(letters, k=n))
    shared = [text(rng.randint(30, 300)) for _ in range(6)]
    rows = [(i, text(rng.randint(0, 90)) + "".join(rng.choice(shared)[rng.randint(0, 20) :] + text(rng.randint(0, 9)) for _ in range(rng.randint(0, 4)))) for i in range(60)]
    return [*rows, (100, None), (101, ""), (102, "a" * 500), (103, "ab" * 300), (104, "short"), (105, rows[7][1]), (106, shared[0] + "\0" + shared[1])]


def test_match_lengths_equal_a_plain_search():
    strings = [t.encode() for _, t in made_up_rows(5)[:5] if t] + [b"\0\0a", b"\xff" * 40]
    joined = [(s, p) for s in range(len(strings)) for p in range(len(strings[s]) + 1)]

    def match(x, y):
        a, b = strings[x[0]][x[1] :], strings[y[0]][y[1] :]
        return next((i for i, (c, d) in enumerate(zip(a, b)) if c != d), min(len(a), len(b)))

    expected = [max(match(x, y) for y in joined if y != x) for x in joined]
    assert match_lengths(strings).tolist() == expected


def test_marks_what_counting_windows_marks(spark):
    for seed, size in ((1, 40), (2, 100), (3, 200)):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        assert found(df, size) == brute_force.repeated_bytes(rows, size)


def test_a_crowded_gram_is_indexed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_per_part", lambda size: 4)
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh ", k=70))
    text = lambda: "".join(rng.choices("abcdefgh ", k=50))
    rows = [(i, text() + passage[rng.randint(0, 9) :] + text()) for i in range(80)]
    data = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(data, 40) == brute_force.repeated_bytes(rows, 40)


def test_documents(frame, documents, empty):
    assert found(frame, 200) == brute_force.repeated_bytes([r[:2] for r in documents], 200)
    assert mark_repeats(empty, build_repeat_table(empty)).count() == 0
