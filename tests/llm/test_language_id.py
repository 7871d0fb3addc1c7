"""Test language identification accuracy on held-out text in synthetic languages."""

import random
from collections import Counter, defaultdict

import pytest

from cardmart.errors import LayoutError
from cardmart.llm.language_id import MAX_LANGUAGES, fit_language_filters
from tests.llm.corpora import table
from tests.support import create_df


def make_text_generator(seed):
    rng = random.Random(seed)
    syllables = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñß", k=rng.randint(2, 3)))
        for _ in range(25)
    ]
    return lambda num_words: " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def speakers():
    """Return a text generator per language, for more languages than fit in one byte of a filter cell."""
    return {f"l{seed}": make_text_generator(seed) for seed in range(11)}


@pytest.fixture(scope="module")
def examples(spark, speakers):
    mixed_rows = [
        (f"{generate(300)} {speakers['l0'](15)}", lang)
        for lang, generate in speakers.items()
        for _ in range(8)
    ]
    return create_df(
        spark,
        [*mixed_rows, (None, "l1"), ("unlabelled", None)],
        "text string, lang string",
    )


def predict_languages(spark, filters, texts):
    predictions_df = table(spark, enumerate(texts)).select(
        "doc_id", filters.predict("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_held_out_texts_using_their_full_content(spark, speakers, examples):
    held_out = [
        (lang, generate(8).upper())
        for lang, generate in speakers.items()
        for _ in range(20)
    ]
    held_out.append(("l9", f"{speakers['l2'](5_000)} {speakers['l9'](60_000)}"))
    predictions = predict_languages(
        spark, fit_language_filters(examples), [text for _, text in held_out]
    )
    assert [prediction.lang for prediction in predictions] == [
        lang for lang, _ in held_out
    ]
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def grams(text):
    padded = f" {' '.join(text.casefold().split())} "
    return [padded[i : i + n] for n in (2, 4) for i in range(len(padded) - n + 1)]


def test_scores_match_exact_ngram_sets(spark, speakers, examples):
    counts = defaultdict(Counter)
    for text, lang in examples.dropna().collect():
        counts[lang].update(grams(text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    freqs = {
        lang: {gram: count / totals[lang] for gram, count in lang_counts.items()}
        for lang, lang_counts in counts.items()
    }
    ngram_sets = {
        lang: {
            gram
            for gram, freq in lang_freqs.items()
            if all(4 * freq >= other.get(gram, 0) for other in freqs.values())
        }
        for lang, lang_freqs in freqs.items()
    }
    texts = [
        f"{generate(6)} {speakers['l3'](3)}"
        for generate in speakers.values()
        for _ in range(10)
    ]
    for text, prediction in zip(
        texts, predict_languages(spark, fit_language_filters(examples), texts)
    ):
        exact_scores = {
            lang: sum(gram in ngrams for gram in grams(text)) / len(grams(text))
            for lang, ngrams in ngram_sets.items()
        }
        assert (
            exact_scores[prediction.lang]
            == max(exact_scores.values())
            == pytest.approx(prediction.score, abs=1e-6)
        )


def test_learns_ngram_that_occurs_once_in_millions(spark):
    train_df = spark.sql(
        "SELECT concat(repeat('ab ', 1000000), 'xyz') AS text, 'a' AS lang"
    )
    assert predict_languages(spark, fit_language_filters(train_df), ["xyz"]) == [
        ("a", 1.0)
    ]


def test_scores_are_corrected_for_false_positives_in_overloaded_filters(
    spark, speakers, examples
):
    filters = fit_language_filters(examples, cell_bits=12)
    cyrillic_text = "".join(
        random.Random(0).choices("абвгдежзиклмнопрстуфхцчшэюя ", k=20_000)
    )
    known, unknown = predict_languages(
        spark, filters, [speakers["l4"](300), cyrillic_text]
    )
    assert filters.false_positive_rates.min() > 0.25
    assert known.lang == "l4" and unknown.score < 0.05


def test_handles_texts_without_letters_and_tied_scores(spark):
    train_df = create_df(
        spark, [("same words", "b"), ("same words", "a")], "text string, lang string"
    )
    predictions = predict_languages(
        spark,
        fit_language_filters(train_df),
        [None, "", "12 + 3", "\u0301", "🎉", "same", "日"],
    )
    assert predictions == [("und", 0.0)] * 5 + [("a", 1.0), ("a", 0.0)]


def test_handles_empty_training_set_and_rejects_too_many_languages(spark, examples):
    assert predict_languages(
        spark, fit_language_filters(examples.limit(0)), ["text"]
    ) == [("und", 0.0)]
    with pytest.raises(LayoutError):
        fit_language_filters(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'word' AS text")
        )
