"""Language identification on held-out documents and odd texts; a model's chances sum to one."""

import numpy as np

from revgraph.llm.language_id import (
    LanguageModels,
    gram_codes,
    gram_counts,
    identified_languages,
    in_fold,
    letter_slices,
    saved_models,
    trained_languages,
)
from revgraph.sources.tables import load_table


def test_held_out_documents(spark, small_dir):
    docs = load_table(spark, small_dir, "documents")
    held_out = in_fold(docs["doc_id"], 4, 2)
    model = trained_languages(docs.where(~held_out))
    rows = identified_languages(docs.where(held_out), model, ["doc_id", "lang"]).where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    odd = [(1, None, 0.0), (2, "", 0.0), (3, " 12 !?", 0.0), (4, "The " * 200_000, 0.0), (None, "the", 0.0), (6, "漢字漢字漢字漢字", 0.0)]
    got = {r.doc_id: r for r in identified_languages(spark.createDataFrame(odd, "doc_id long, text string, score double"), model).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4, None)] == ["und", "und", "und", "en", "en"]
    assert got[6].rejected and not got[4].rejected


def test_calibration_takes_texts_that_the_models_have_not_counted(spark, small_dir):
    docs = load_table(spark, small_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(docs["doc_id"], 4, 2)
    known = docs.where(~held_out)
    # A text that fills a third of all rows counts once in the sample.
    known = known.unionByName(known.orderBy("doc_id").limit(1).selectExpr("explode(array_repeat(doc_id, 400)) doc_id", "text", "lang"))
    model, again = trained_languages(known), trained_languages(known.repartition(5, "doc_id"))
    assert model.sharpness == again.sharpness and np.allclose(model.limits, again.limits)
    rejected = lambda rows: identified_languages(rows.where("lang is not null"), model).selectExpr("avg(int(rejected))").first()[0]
    assert rejected(docs.where(held_out)) < 0.03
    assert rejected(known) < 0.03


def test_every_text_calibrates(spark):
    # Made up for the test: few texts, of which none falls in the quarter with a hash divisible by four.
    texts = spark.range(200).selectExpr("concat('some words and ', translate(id, '0123456789', 'abcdefghij')) text")
    place = "pmod(xxhash64(text), 4)"
    some = [r.text for k in (1, 2) for r in texts.where(f"{place} = {k}").orderBy("text").limit(3).collect()]
    docs = spark.createDataFrame([(t, "en") for t in some], "text string, lang string")
    model = trained_languages(docs)
    assert model.limits is not None and np.isfinite(model.limits).all()
    assert not any(r.rejected for r in identified_languages(docs, model, ["text"]).collect())


def test_next_characters_share_one(spark):
    text = "abracadabra abacus cab"
    _, chars, offsets = next(letter_slices([text]))
    codes, n = np.unique(gram_codes(chars, offsets), return_counts=True)
    model = LanguageModels.fitted(["x"], np.zeros(len(codes), int), codes, n)
    for context in ("abr", "zzz", " ca"):
        head = sum(ord(c) * (c != " ") << (16 * (2 - i)) for i, c in enumerate(context)) << 16
        following = [0, *{ord(c) for c in text if c != " "}]
        costs = model.costs(np.array([head + c for c in following], np.uint64))
        assert np.exp(-costs).sum() <= 1 + 1e-6
        assert np.exp(-costs).sum() > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identified_languages(docs, trained_languages(docs)).collect()] == ["und"]


def test_large_language_leaves_small_one_its_model(spark):
    # Made up for the test: random characters give "aa" over a million different n-grams.
    draw = np.random.default_rng(3)
    large = [("".join(map(chr, draw.integers(0x4E00, 0x9000, 100_000))), "aa") for _ in range(12)]
    docs = spark.createDataFrame([*large, ("small words of a small language", "zz")], "text string, lang string")
    counts = gram_counts(docs).cache()
    model, rows = saved_models(counts), counts.toPandas()
    assert model.languages == ["aa", "zz"] and len(model.parts) > 1
    codes = rows["gram"].to_numpy().view(np.uint64)
    whole = LanguageModels.fitted(model.languages, (rows["lang"] == "zz").to_numpy().astype(int), codes, rows["n"].to_numpy())
    some = np.concatenate((codes[:2000], codes[(rows["lang"] == "zz").to_numpy()]))
    assert np.allclose(model.costs(some), whole.costs(some))
    assert identified_languages(docs.where("lang = 'zz'"), model, ["lang"]).first().lang_pred == "zz"
