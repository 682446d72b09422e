"""Test the language model and quality rules against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    random_sentence,
    split_words,
)
from tests.support import assert_rows, make_df, measure_shuffle_bytes, collect_tuples
from tillhouse.llm import kneser_ney, ngram_arrays
from tillhouse.llm.corpus_perplexity import fit_and_score
from tillhouse.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel
from tillhouse.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules

SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNeyModel:
    """Dictionary-based interpolated modified Kneser-Ney model for a single language."""

    def __init__(self, texts: list[str], order: int):
        word_counts = Counter(word for text in texts for word in split_words(text))
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown = max(len(word_counts) - len(self.known), 1)
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = (0, *self.estimate(Counter(counts.values())))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(count_freqs: Counter) -> tuple:
        if not all(count_freqs[count] for count in (1, 2, 3)):
            return FALLBACK_DISCOUNTS
        scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        discounts = [
            k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
        ]
        return (
            discounts
            if all(0 < d < k for k, d in enumerate(discounts, 1))
            else FALLBACK_DISCOUNTS
        )

    def ngrams(self, text: str) -> list[tuple]:
        words = [word if word in self.known else None for word in split_words(text)]
        padded = [""] * (self.order - 1) + words + [""]
        return [
            tuple(padded[start : start + self.order]) for start in range(len(words) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count - discounts[min(ngram_count, 3)] + discount_mass * backoff_prob
        ) / sum(counts.values())

    def log_perplexity(self, text: str) -> float:
        ngrams = self.ngrams(text)
        probs = (
            self.probability(g) / (self.unknown if g[-1] is None else 1) for g in ngrams
        )
        return -sum(map(math.log, probs)) / len(ngrams)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + k
        for start, w in enumerate(windows)
        if window_counts[w] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_perplexity_matches_reference_on_seen_and_unseen_texts(
    spark, cluster_like, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(ngram_arrays, "MERGED_ENTRIES", 200)
    rng = random.Random(8)
    languages = ["aa"] * 120 + ["bb"] * 30 + [None] * 2
    rows = [(doc_id, prose(rng), lang) for doc_id, lang in enumerate(languages)] + [
        (500, "", "aa")
    ]
    model = KneserNeyModel.fit(make_df(spark, SCHEMA, rows).repartition(3), order, 1000)
    eval_rows = [
        *rows[::15],
        *rows[-2:],
        (600, prose(rng), "aa"),
        (601, "qq the zz", "bb"),
    ]
    scored_df = model.score(
        make_df(spark, SCHEMA, [*eval_rows, (700, "the", "cc")]).repartition(4), 100
    )
    actual = dict(collect_tuples(scored_df.select("doc_id", "log_perplexity")))
    assert math.isnan(actual.pop(700))
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [text for _, text, doc_lang in rows if doc_lang == lang], order
        )
        for lang in set(languages)
    }
    expected = {
        doc_id: reference_models[lang].log_perplexity(text)
        for doc_id, text, lang in eval_rows
    }
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_fit_and_score_matches_reference(spark, cluster_like, order):
    rng = random.Random(8)
    languages = ["aa"] * 120 + ["bb"] * 30 + [None] * 2
    texts = [(prose(rng), lang) for lang in languages] + [("", "aa"), (None, "cc")]
    rows = [
        (doc_id, *text)
        for doc_id, text in enumerate(texts + texts[::9] + texts[:3] * 4)
    ]
    scored_df = fit_and_score(
        make_df(spark, SCHEMA, rows).repartition(3), order, block_bytes=9000
    )
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [text for _, text, doc_lang in rows if doc_lang == lang], order
        )
        for lang in {*languages, "cc"}
    }
    expected = {
        doc_id: reference_models[lang].log_perplexity(text)
        for doc_id, text, lang in rows
    }
    actual = dict(collect_tuples(scored_df.select("doc_id", "log_perplexity")))
    assert actual == pytest.approx(expected, rel=1e-9)
    assert not spark.catalog.listTables(pattern="blocks_*")


def test_scores_corpus_without_words(spark):
    scored_df = fit_and_score(make_df(spark, SCHEMA, [(1, None, "aa"), (2, " ", "aa")]))
    expected = ReferenceKneserNeyModel([None, " "], 3).log_perplexity("")
    assert_rows(
        scored_df.select("doc_id", "log_perplexity"), [(1, expected), (2, expected)]
    )


def test_shuffle_size_is_under_three_times_text_size(spark, cluster_like):
    rng = random.Random(3)
    rows = [(doc_id, prose(rng, 20), "aa") for doc_id in range(600)]
    docs_df = make_df(spark, SCHEMA, rows)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_tuples(apply_quality_rules(docs_df))
    )
    assert 0 < shuffle_bytes < 3 * sum(len(text) for _, text, _ in rows)


def test_words_seen_twice_remain_distinct_in_large_vocabulary(spark, cluster_like):
    # Generate 70,000 synthetic words, each occurring twice.
    texts = [
        " ".join(f"w{100 * doc_idx + word_idx}" for word_idx in range(100))
        for doc_idx in range(700)
    ] * 2
    texts += ["a few words that occur once"]
    model = KneserNeyModel.fit(
        make_df(spark, SCHEMA, [(0, text, "aa") for text in texts])
    )
    reversed_text = " ".join(reversed(texts[699].split()))
    eval_texts = [
        texts[699],
        reversed_text,
        texts[0],
        "qq zz xx",
        "w69903 w5 once w69901",
    ]
    scored_df = model.score(
        make_df(spark, SCHEMA, [(*row, "aa") for row in enumerate(eval_texts)])
    )
    actual = [
        value
        for _, value in sorted(
            collect_tuples(scored_df.select("doc_id", "log_perplexity"))
        )
    ]
    assert actual[0] < actual[1]
    assert actual == pytest.approx(
        [*map(ReferenceKneserNeyModel(texts, 3).log_perplexity, eval_texts)], rel=1e-9
    )


def test_ngrams_with_large_ids_do_not_collide():
    ids = np.array([0, 1, 2**16, 2**31, 2**32 + 1, 2**40])
    ngrams = np.random.default_rng(1).choice(ids, (4, 2000))
    (array,) = ngram_arrays.NgramArray.read(ngram_arrays.count(ngrams, 3, 1))
    expected, counts = np.unique(ngrams, axis=1, return_counts=True)
    assert np.array_equal(array.grams, expected) and np.array_equal(
        array.counts, counts
    )
    codes, unique_indices = ngram_arrays.factorize_ngrams(ngrams)
    assert np.array_equal(ngrams[:, unique_indices], expected) and np.array_equal(
        expected[:, codes], ngrams
    )
    trie = ngram_arrays.Trie(array.grams)
    assert np.array_equal(array.grams[:, trie.find(ngrams)[1]], ngrams)
    assert (trie.find(ngrams + [[0], [0], [0], [2**40 + 2]])[1] == -1).all()


def test_counts_and_base_rules_on_edge_cases(spark):
    rng = random.Random(2)
    repeated_phrase = "a b c d e f g h i"
    filler = [f"w{i}" for i in range(42)]
    texts = [prose(rng) for _ in range(5)] + [
        random_sentence(rng, 19),
        random_sentence(rng, 20),
        "la " * 9,
    ]
    texts += [
        " ".join([repeated_phrase, *filler[:size], repeated_phrase])
        for size in (41, 42)
    ]
    texts += ["<a> #\n\n \n \n<a> #\n<a> # \n<a> #", "la " * 8]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = apply_quality_rules(
        make_documents_df(spark, rows).withColumn("lang", F.lit(None))
    )
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.filter("kept = base_failed").isEmpty()


def test_rejects_low_and_high_perplexity_outliers_per_language(spark):
    rng = random.Random(5)

    def make_hex_text() -> str:
        return " ".join(f"{rng.getrandbits(40):x}" for _ in range(80))

    def shuffle_words(text: str) -> str:
        return " ".join(rng.sample(text.split(), 80))

    phrases = [random_sentence(rng, 5) for _ in range(400)]
    texts = [" ".join(rng.sample(phrases, 16)) for _ in range(300)]
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(texts)]
    rows += [(1000 + i, make_hex_text(), "hex") for i in range(30)]
    rows += [(2000, shuffle_words(texts[0]), "aa"), (2001, make_hex_text(), "rare")]
    rows += [
        (3000 + i, " ".join(f"spam{n}" for n in range(80)), "aa") for i in range(150)
    ]
    rejected_df = apply_quality_rules(make_df(spark, SCHEMA, rows)).filter("NOT kept")
    exceeds_max = dict(
        collect_tuples(rejected_df.selectExpr("doc_id", "perplexity > max_perplexity"))
    )
    assert exceeds_max == {2000: True, **{3000 + i: False for i in range(150)}}


def test_keeps_texts_with_few_duplicates(spark):
    rng = random.Random(6)
    texts = [random_sentence(rng, 80) for _ in range(200)]
    texts += [texts[0]] + [texts[1]] * 3 + [texts[2]] * 60
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rejected_df = apply_quality_rules(make_df(spark, SCHEMA, rows)).filter("NOT kept")
    assert_rows(
        rejected_df.select("doc_id"),
        [(doc_id,) for doc_id, text, _ in rows if text == texts[2]],
    )


def test_empty_input(spark):
    assert collect_tuples(apply_quality_rules(make_df(spark, SCHEMA, []))) == []
