"""The stages of the corpus pipeline on rows that share ids or texts."""

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, len(text or "")) for i, text, lang in rows], COLUMNS).repartition(3)


def _words(name, n=60):
    return " ".join(f"{name}{i * i}" for i in range(n))


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_row_of_each_group_stays(spark):
    a, b, c = map(_words, ("alpha", "beta", "gamma"))
    docs = _docs(spark, [(5, a, "en"), (5, a, "en"), (3, a, "en"), (3, a, "en"), (None, b, "en"), (None, b, "en"), (None, c, "en"), (3, c, "en")])
    once = stages.drop_near_duplicates(spark, docs, "")
    assert once.columns == docs.columns
    assert _rows(once) == sorted([(3, a), (None, b), (3, c)], key=repr)
    assert _rows(stages.cut_repeated_passages(spark, once, "")) == _rows(once)


def test_rows_with_a_benchmark_passage_go_whatever_their_id(spark, tmp_path):
    item, clean = _words("question", 12), _words("clean")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [(1, clean, "en"), (1, f"so {item} end", "en"), (None, item, "en"), (None, clean, "en"), (2, None, "en")])
    assert _rows(stages.drop_benchmark_passages(spark, docs, str(tmp_path))) == sorted([(1, clean), (None, clean), (2, None)], key=repr)


def test_texts_with_letters_stay_without_any_label(spark):
    texts = ["some words", "é", "新聞", None, "", "12 ?!"]
    for label in (None, "en"):
        docs = _docs(spark, [(i, text, label) for i, text in enumerate(texts)])
        assert _rows(stages.keep_known_languages(spark, docs, "")) == list(enumerate(texts[:3]))


def test_only_characters_cut_in_two_go_with_a_repeat(spark):
    # Made up for the test: texts with replacement characters of their own, and repeats that end inside a character.
    passage = _words("again", 40)
    # "é" and "è" share their first byte, "é" and "©" their last one; the emoji share three of four bytes.
    docs = _docs(spark, [(1, f"a\ufffd é{passage}é \ufffdb", "en"), (2, f"c ©{passage}è d", "en"), (3, f"\ufffd{passage}😀", "en"), (4, f"x{passage}😁y", "en")])
    found = stages.cut_repeated_passages(spark, docs, "")
    assert _rows(found) == [(1, "a\ufffd  \ufffdb"), (2, "c  d"), (3, "\ufffd"), (4, "xy")]
    assert all(r.n_chars == len(r.text) for r in found.collect())


def test_columns_named_like_the_stages_own(spark, tmp_path):
    spark.createDataFrame([(1, _words("question", 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = {name: name for name in ("_row", "_kept", "_repeats", "_language", "_likeness", "row")}
    docs = _docs(spark, [(1, _words("alpha"), "en"), (2, _words("beta"), "en")]).selectExpr("*", *(f"'{v}' AS `{k}`" for k, v in own.items()))
    for _, stage in stages.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert [{k: r[k] for k in own} for r in docs.collect()] == [own, own]


def test_all_stages_in_a_row(spark, tiny):
    import os

    import tokenizers

    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    found = {r.doc_id: r for r in stages.run(spark, tiny).collect()}
    assert 0.5 * len(docs) < len(found) < len(docs) and set(found) < set(docs)
    tokenizer = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    whole = 0
    for i, row in found.items():
        ids = [int.from_bytes(row.ids[a : a + 4], "little") for a in range(0, len(row.ids), 4)]
        assert row.n_tokens == len(ids) and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        whole += ids == tokenizer.encode(docs[i], add_special_tokens=False).ids
    assert whole > 0.5 * len(found)
