"""Quality rules, mixing, token counts, packing, language and quality models on small made-up texts."""

import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankfold.llm.language_id import ByteTagger, fit_language_tagger, predict_language
from rankfold.llm.mixing import mix_sources, poisson_table
from rankfold.llm.packing import best_fit_decreasing, lower_bound, pack_documents
from rankfold.llm.quality_classifier import View, fit_quality_model, score_quality, sure_labels
from rankfold.llm.quality_rules import apply_quality_rules
from rankfold.llm.tokens import count_tokens, load_pieces, load_words, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# Odd texts made up for the tests: blanks of all kinds, control strings, combining marks.
ODD_TEXTS = [None, "", " ", "\n\n", " a", "a  b   c ", "a\tb\x0bc\r\nd", "x " * 3000, "<s> </s> <|endoftext|> a",
             "it's we're 's", "é ̈x", "İstanbul　a\u0085b", "▁ a▁ b", "#*$%&|<> ##", "don't stop, don't stop, don't stop"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, **more):
    rows = [(i, x, "en", "s", len(x or "")) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({k: F.lit(v) for k, v in more.items()})


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_text_statistics_match_plain_counts(spark, corpus):
    docs = documents(spark, ODD_TEXTS, kept="clash", n_words=5).select(DOCS.replace(" long", "").replace(
        " string", "").split(", ") + ["kept", "n_words"]).unionByName(
        corpus.where("doc_id % 10 = 3"), allowMissingColumns=True)
    for row in apply_quality_rules(docs).collect():
        w, text = words_of(row["text"]), row["text"] or ""
        lines = [x for x in text.split("\n") if words_of(x)]
        seen, covered = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[tuple(w[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        assert (row["n_words"], row["word_chars"]) == (len(w), sum(map(len, w)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)
        assert row["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (row["kept"] and row["base_failed"])


def test_boilerplate_goes_and_copies_stay(spark):
    own = [" ".join(f"w{chr(97 + i)}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60)) for i in range(20)]
    menu = "Home | Shop | About us, all rights reserved " * 5
    texts = [f"{menu}\n{x}" for x in own[:15]] + [own[15]] * 30
    texts += [menu + "\n" + " ".join(f"z{chr(97 + i)}{chr(97 + k)}" for k in range(20)) for i in range(3)]
    rows = {r["doc_id"]: r for r in apply_quality_rules(documents(spark, texts), max_repeat_percent=100).collect()}
    assert all(rows[i]["clean_text"] == own[i] for i in range(15))
    assert all(rows[i]["kept"] for i in range(15, 45)) and rows[20]["clean_text"] == own[15]
    assert not any(rows[i]["kept"] for i in range(45, 48))


def own_words(i, n):
    return " ".join(f"v{chr(97 + i)}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(n))


def test_long_boilerplate_lines_go(spark):
    notice = " ".join(f"licence{chr(97 + k)}" for k in range(26)) * 2  # more than 240 characters
    rows = apply_quality_rules(documents(spark, [f"{notice}\n{own_words(i, 60)}" for i in range(15)])).collect()
    assert [r["clean_text"] for r in rows] == [own_words(r["doc_id"], 60) for r in rows]


def test_copies_do_not_hide_boilerplate_of_their_host(spark):
    texts = [f"Home | Shop\n{own_words(i, 60)}" for i in range(15)] + [own_words(20, 60)] * 4000
    rows = apply_quality_rules(documents(spark, texts)).where("doc_id < 15").collect()
    assert [r["clean_text"] for r in rows] == [own_words(r["doc_id"], 60) for r in rows]


def test_left_percent_counts_digits_and_repeated_lines(spark):
    line = "call 0123456789 0123456789 0123456789"  # made up
    texts = [f"{line}\n" * 20 + own_words(i, 60) for i in range(15)]
    for row in apply_quality_rules(documents(spark, texts), max_repeat_percent=100).collect():
        assert row["left_percent"] == pytest.approx(100 * len(own_words(0, 60)) / len(texts[0]))
        assert not row["kept"]


def test_one_of_many_near_copies_stays_whole(spark):
    article = [own_words(i, 20) for i in range(8)]
    texts = ["\n".join(article[:i % 8] + [own_words(8 + i, 20)] + article[i % 8 + 1:]) for i in range(14)]
    rows = apply_quality_rules(documents(spark, texts + texts[:1] * 3), min_documents=5).collect()
    kept = {r["text"] for r in rows if r["kept"]}
    assert len(kept) == 1 and all(r["clean_text"] == r["text"] for r in rows if r["kept"])


def test_poisson_table_and_mixture(spark):
    sums = spark.range(1).select(poisson_table(F.lit(3.5))).first()[0]
    want = np.cumsum([math.exp(-3.5) * 3.5 ** k / math.factorial(k) for k in range(len(sums))])
    assert np.allclose(sums, want) and sums[-1] > 1 - 1e-12
    rows = [(i, "x" * 99, None, "big" if i % 10 else None, 99) for i in range(20_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copy", F.lit("clash"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("unknown", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights.na.fill("big", ["source"]).limit(1)).groupBy("source").count().collect()
    assert [r["source"] for r in mixed] == ["big"] and abs(mixed[0]["count"] - 20_000) < 900
    even = mix_sources(docs, temperature=0.0)
    share = {r["source"]: r["count"] for r in even.groupBy("source").count().collect()}
    assert abs(share["big"] - 10_000) < 600 and abs(share[None] - 10_000) < 900
    again = mix_sources(docs.repartition(7), temperature=0.0)
    assert even.select("doc_id", "copy").exceptAll(again.select("doc_id", "copy")).isEmpty()
    # A rate far above one draw's range: 20,000 characters' worth of a single short document.
    rare = spark.createDataFrame([(1, "a" * 99, None, "a", 99)] + rows[1:9], DOCS)
    many = mix_sources(rare.unionAll(docs.drop("copy").where("source = 'big'")), temperature=0.0)
    assert abs(many.where("doc_id = 1 and source = 'a'").count() - 9000) < 500


def test_token_counts_equal_whole_text_encoding(spark, corpus):
    path = tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, ODD_TEXTS).select("doc_id", "text").unionAll(corpus.select("doc_id", "text").limit(100))
    model = load_pieces(path)[0]
    for row in docs.select("text", count_tokens(F.col("text"), path).alias("n")).collect():
        assert row["n"] == len(model.encode(row["text"] or ""))


def test_packing_keeps_every_token_once(spark, corpus):
    path = tokenizer_file("word_bpe_49k.json")
    texts = ODD_TEXTS + [r["text"] for r in corpus.limit(150).collect()] + ["same text"] * 3
    packed = pack_documents(documents(spark, texts), path, capacity=512, tokens_per_part=20_000).toPandas()
    model = load_words(path)[0]
    by_doc = {i: rows.sort_values("piece") for i, rows in packed.groupby("doc_id")}
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = [ids[k:k + 512] for k in range(0, len(ids), 512)]
        assert by_doc[i]["length"].tolist() == [len(x) for x in pieces]
        assert by_doc[i]["start"].tolist() == [512 * k for k in range(len(pieces))]
        assert by_doc[i]["ids_crc32"].tolist() == [crc32(np.array(x, "<u4").tobytes()) for x in pieces]
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        ends = rows["offset"] + rows["length"]
        assert rows["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= 512
    bounds = packed.groupby(packed["sequence_id"] // 2 ** 32)["bound"].first()
    assert bounds.sum() <= packed["sequence_id"].nunique() <= 1.02 * bounds.sum()


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    assert lower_bound(np.array([6, 6, 6, 4]), 10) == 3 and lower_bound(np.array([], int), 10) == 0
    for _ in range(200):
        planted = [rng.multinomial(20 - k, np.ones(k) / k) + 1 for k in rng.integers(1, 6, 12)]
        lengths = np.concatenate(planted)  # fills 12 bins of 20 exactly
        assert lower_bound(lengths, 20) == 12
        some = lengths[rng.random(len(lengths)) < 0.8]
        bins, offsets = best_fit_decreasing(some, 20)
        assert lower_bound(some, 20) <= len(set(bins.tolist())) and (offsets + some <= 20).all()


def test_language_gradients_and_held_out_accuracy(spark, corpus):
    tagger = ByteTagger.start(["a", "b"], 3, 1)
    x, y = np.random.default_rng(0).integers(1, 256, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        p = tagger.label(tagger.states(x, "on"), tagger.states(x, "back"))
        return -np.log(p[:, y, np.arange(4)].astype(float)).mean()
    for name, g in tagger.gradients(x, y).items():
        at, w = np.unravel_index(np.abs(g).argmax(), g.shape), tagger.weights[name]
        w[at] += 0.02
        up = loss()
        w[at] -= 0.04
        assert (up - loss()) / 0.04 == pytest.approx(g[at], rel=0.05)
        w[at] += 0.02
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = fit_language_tagger(corpus.where(~held), steps=150)
    found = corpus.where(held).select("lang", predict_language(F.col("text"), tagger).alias("p"))
    assert found.where("lang = p.lang_pred").count() >= 0.95 * found.count()
    odd = documents(spark, [None, "", "12 %", "x" * 300_000]).select(predict_language(F.col("text"), tagger).alias("p"))
    assert [r["p"]["lang_pred"] == "und" for r in odd.collect()] == [True, True, True, False]
    assert fit_language_tagger(corpus.limit(0)) is None


def test_quality_model_separates_held_out_documents(spark, corpus, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    model = fit_quality_model(corpus, labels.where("doc_id % 4 != 1"))
    found = score_quality(corpus.withColumn("kept", F.lit(1)), model).join(labels.where("doc_id % 4 = 1"), "doc_id")
    assert found.where("quality = 1 and toxic = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0] >= 0.9
    assert found.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0] <= 0.3
    odd = score_quality(documents(spark, ODD_TEXTS).drop("n_chars"), model).collect()
    assert len(odd) == len(ODD_TEXTS) and [r["quality_score"] for r in odd[:4]] == [0, 0, 0, 0]
    assert fit_quality_model(corpus, labels.limit(0)) is None


def test_views_learn_from_what_the_other_is_sure_about_in_all_documents(spark):
    """Made-up features: the text view knows 1 (good) and 2 (bad), the metadata view nothing."""
    views = {"text": View(1), "metadata": View(1)}
    views["text"].names, views["text"].weights = np.array([-1, 1, 2]), np.array([0.0, 5.0, -5.0])
    rows = [([k % 4], [100 + k % 4], k / 4000) for k in range(4000)]
    table = spark.createDataFrame(rows, "text array<int>, metadata array<int>, _draw double").repartition(7)
    limits = {"text": (-4.0, 4.0), "metadata": (-4.0, 4.0)}
    every, some = (sure_labels(table, views, limits, n)["metadata"] for n in (2000, 500))
    assert [x[0] for x in every[0].to_pylist()] == [101, 102] * 1000 and every[1].tolist() == [1.0, 0.0] * 1000
    assert len(some[0]) == 500 and len(sure_labels(table, views, limits, 9)["text"][0]) == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert apply_quality_rules(none).isEmpty() and mix_sources(none).isEmpty()
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).isEmpty()
    assert score_quality(none, None).isEmpty()
