"""Each text operator against a plain version, over real documents and odd rows."""

import os

import brute_force
import numpy as np
import pytest

from dexlens.llm.decontaminate import find_contamination
from dexlens.llm.hash_arrays import write_array
from dexlens.llm.kneser_ney import fit_bigrams, score_texts
from dexlens.llm.language_id import fit_profiles, identify_language
from dexlens.llm.simhash import linking_pairs, near_duplicates
from dexlens.llm.token_counts import count_tokens, pieces
from dexlens.llm.word_bpe import Remembered, WordTable, build_word_table, decode_texts, encode_texts


def by_id(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates(frame, documents, empty):
    assert by_id(near_duplicates(frame)) == brute_force.near_duplicates([r[:2] for r in documents])
    assert near_duplicates(empty).count() == 0


def test_linking_pairs_connect_like_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)
    values = np.unique(np.concatenate([base, (base[:, None] ^ np.bitwise_xor.accumulate(flips, axis=1)).ravel()]))

    def groups(pairs):
        label = {int(v): int(v) for v in values}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                if label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
        return label

    near = [(int(a), int(b)) for a in values for b in values if a < b and int(a ^ b).bit_count() <= 4]
    found = list(zip(*(x.tolist() for x in linking_pairs(values, 4))))
    assert groups(found) == groups(near)
    assert len(found) < len(values) and all((a ^ b).bit_count() <= 4 for a, b in found)


def test_benchmark_contamination(spark, frame, documents, empty):
    words = documents[5][1].split()
    items = [(1, " ".join(words[4:40])), (2, " ".join(words[:12]).upper()), (2, " ".join(words[:12])), (3, "a b"), (4, None), (5, "?!"), (6, "A"), (7, "fin's"), (8, " ".join(words[4:14]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(find_contamination(frame, benchmark)) == {
        i: (n, hit, found) for i, (n, hit, found) in brute_force.contamination([r[:2] for r in documents], items).items()
    }
    none = find_contamination(frame, benchmark.limit(0))
    assert none.where("n_hit > 0 OR size(items) > 0").count() == 0 and none.count() == len(documents)
    assert find_contamination(empty, benchmark).count() == 0


def test_bigram_scores(frame, documents, empty):
    train = [r[:2] for r in documents if r[0] % 3]
    found = by_id(score_texts(frame, fit_bigrams(frame.where("doc_id % 3 <> 0"))))
    for i, expected in brute_force.bigram_scores(train, [r[:2] for r in documents]).items():
        assert found[i] == pytest.approx(expected, rel=1e-9), i
    assert by_id(score_texts(frame, fit_bigrams(empty)))[10_001] == pytest.approx((1, 0, 0, 0))
    assert score_texts(empty, fit_bigrams(frame)).count() == 0


def test_word_table_encodes_and_decodes_like_the_tokenizer(frame, documents, empty):
    import tokenizers

    path = vocabulary("word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    table = build_word_table(frame, path)
    found = by_id(decode_texts(encode_texts(frame, table), path))
    assert by_id(encode_texts(frame, table, decode_with=path)) == found
    for i, text, _ in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), np.array(ids, dtype="<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)), i
    assert encode_texts(empty, build_word_table(empty, path)).count() == 0


def test_known_words_are_remembered_in_fixed_space():
    memory = Remembered(4)
    ask = lambda *hashes: memory.new(np.array(hashes, dtype=np.uint64)).tolist()
    assert ask(0, 5, 0, 5, 2) == [0, 4, 1]
    assert ask(2, 5, 0) == [] and ask() == []
    # 9 takes the place of 5, which is new again; words are repeated, never lost.
    assert ask(9, 9) == [0] and ask(5, 0) == [0]
    assert len(memory.places) == 4


def test_words_that_share_a_hash(spark):
    import tokenizers

    # The two strings of this pattern collide in any sum of powers modulo 2**64.
    bits = [i.bit_count() % 2 for i in range(2048)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits), "one more word"]
    path = vocabulary("word_bpe_49k.json")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = build_word_table(df, path)
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [bytes(r.ids) for r in encode_texts(df, table).orderBy("doc_id").collect()] == want
    # As if other words with the same hashes had been stored.
    for shard in range(table.shards):
        if (words := table.column("word", shard)) is not None:
            write_array(table.folder, "check", shard, np.zeros(len(words), dtype=np.uint64))
    again = encode_texts(df, WordTable(table.folder + "/.", table.shards, path))
    assert [bytes(r.ids) for r in again.orderBy("doc_id").collect()] == want


def test_token_counts(frame, documents, empty):
    import sentencepiece
    import tokenizers

    path = vocabulary("byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    found = by_id(count_tokens(frame, path, limit=100))
    for i, text, _ in documents:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert found[i] == (len((text or "").encode()), n, n > 100)
    model = vocabulary("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    found = by_id(count_tokens(frame, model))
    assert all(found[i][1] == len(processor.encode(text or "")) for i, text, _ in documents)
    assert count_tokens(empty, path).count() == 0


def test_long_texts_are_cut_where_no_token_can_lie():
    text = "one two\n\n three" * 9 + "  " + "x" * 50
    parts = pieces(text, 20)
    assert "".join(parts) == text and len(parts) > 3
    assert all(not a[-1].isspace() and b[0].isspace() for a, b in zip(parts, parts[1:]))


def test_language_of_held_out_documents(spark, small, frame, empty):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    profiles = fit_profiles(docs.where("doc_id % 4 <> 2"))
    held_out = identify_language(docs.where("doc_id % 4 = 2 AND lang IS NOT NULL"), profiles)
    right = held_out.where("lang = lang_pred").count()
    assert right >= 0.97 * held_out.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(frame, profiles).where("doc_id >= 10000").collect()}
    assert [odd[10_000 + i] for i in range(4)] == [("und", 0.0)] * 4
    assert all(0 <= score <= 1 for _, score in odd.values())
    assert identify_language(frame, fit_profiles(empty)).select("lang_pred").distinct().collect()[0][0] == "und"
    assert identify_language(empty, profiles).count() == 0
