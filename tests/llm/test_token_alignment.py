"""Token alignment against both libraries run on whole texts, one text at a time."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from dexlens.llm.token_alignment import Plane, align_tokens, planes_of

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def aligned(rows, vocabularies):
    import sentencepiece
    import tokenizers

    from dexlens.llm.token_counts import byte_alphabet

    first = tokenizers.Tokenizer.from_file(vocabularies[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    alphabet = byte_alphabet()

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace(SPACE, " ").encode()

    documents, links_of = Counter(), {}
    groups_of = {}
    for key, text in rows:
        whole = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [piece(i) for i in b]
        links_of[key], groups_of[key] = [], []
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            continue
        i = j = 0
        left, right, own = len(a_bytes[0]), len(b_bytes[0]), ([a[0]], [b[0]])
        while True:
            links_of[key].append((a[i], b[j]))
            if left == right:
                groups_of[key].append(own)
                i, j = i + 1, j + 1
                if i == len(a):
                    break
                left, right, own = left + len(a_bytes[i]), right + len(b_bytes[j]), ([a[i]], [b[j]])
            elif left < right:
                i += 1
                left += len(a_bytes[i])
                own[0].append(a[i])
            else:
                j += 1
                right += len(b_bytes[j])
                own[1].append(b[j])
        documents.update(set(links_of[key]))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    out = {}
    for key, links in links_of.items():
        groups = groups_of[key]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out[key] = (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
        )
    return out


def test_alignment_of_documents(spark, documents, frame, vocabularies):
    odd = ["  two  spaces ", "tab\t then\n line", f"a{SPACE}b", f" {SPACE} ", "<s> </s> <unk> <|endoftext|>", "a　b  c", "\x00\x01", "one"]
    rows = [(i, text) for i, text, _ in documents] + [(20_000 + i, text) for i, text in enumerate(odd)]
    more = spark.createDataFrame([(i, text) for i, text in rows if i >= 20_000], "doc_id long, text string")
    found = align_tokens(frame.select("doc_id", "text").union(more), *vocabularies).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == aligned(rows, vocabularies)
    assert len(found) == len(rows)


def test_repeated_keys_and_clashing_columns(spark, vocabularies):
    rows = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "a b", "y")], "doc_id long, text string, key string")
    found = align_tokens(rows, *vocabularies).collect()
    assert [r.count_sum for r in found] == [6, 6, 6]
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"]


def test_no_rows(empty, vocabularies):
    assert align_tokens(empty, *vocabularies).count() == 0


def test_planes_keep_texts_and_links():
    pairs, texts = np.array([5, 5, 5, 9, 5]), np.array([0, 0, 0, 2047, 9])
    planes = planes_of(pairs, texts)
    assert [plane.counts().tolist() for plane in planes] == [[2, 1], [], [1]]
    links = sum(plane.give_back(np.ones((len(plane.pairs), 1), dtype=np.int64), 2048) << max(digit - 1, 0) for digit, plane in enumerate(planes))
    assert {int(i): int(links[i, 0]) for i in np.flatnonzero(links[:, 0])} == {0: 3, 9: 1, 2047: 1}
    again = Plane.read(dict(zip(("pairs", "sizes", "places", "bits"), planes[0].packed())))
    assert again.places.tolist() == planes[0].places.tolist()
