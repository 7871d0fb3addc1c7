"""Test URL rule matching, Markov model smoothing and held-out accuracy. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cardmart.llm.markov import fit_markov_models
from cardmart.llm.queries import URL_RULES
from cardmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.llm.corpora import WORDS, index_by_id, table
from tests.support import create_df

URL_CASES = {
    "https://WWW.Example.ORG/es/1?x=/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/10": ("example.org", "/en/10", "example.org/en/1", BLOCK),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://org/": ("org", "/", "org/", ALLOW),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "http://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", BLOCK),
    "x://a.com/fr/://b.org/": ("a.com", "/fr/://b.org/", "com/fr/", ALLOW),
    "http://sitcom/de/": ("sitcom", "/de/", None, None),
    "example.org/es/": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return table(spark, enumerate(urls), "page_id", "url")


def test_longest_matching_rule_takes_precedence(spark):
    assert {
        row.url: tuple(row[2:])
        for row in apply_rules(pages(spark, URL_CASES), URL_RULES).collect()
    } == URL_CASES
    tied_rules = [Rule(ALLOW, "a.org"), Rule(BLOCK, "org", "/xy")]
    assert (
        apply_rules(pages(spark, ["http://a.org/xy"]), tied_rules).first().verdict
        == BLOCK
    )


def reference_match_url(url, rules):
    host_and_path = re.split("[?#]", url.partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.lower(), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_match = max(
        (
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in matching_rules
        ),
        default=None,
    )
    return (
        (host, path, best_match[2], best_match[1])
        if best_match
        else (host, path, None, None)
    )


def test_rules_and_verdicts_match_reference(spark):
    rng = random.Random(18)

    def generate_host_and_path():
        return ".".join(
            rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))
        ), "/" + "".join(rng.choices("xy/", k=2))

    targets = [generate_host_and_path() for _ in range(25)]
    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), host, path[: rng.randint(1, 3)])
        for host, path in targets
    ]
    url_templates = [
        "http://{}{}",
        "s://A.{}{}?q=/x",
        "{}{}",
        "http://{}#{}",
        "http://b{}{}z",
    ]
    urls = [
        rng.choice(url_templates).format(*generate_host_and_path())
        for _ in range(1_500)
    ]
    for row in filter_urls(pages(spark, urls), rules).collect():
        host, path, rule, verdict = reference_match_url(row.url, rules)
        model_verdict = BLOCK if row.block_probability > 0.5 else ALLOW
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            rule,
            verdict or model_verdict,
        )


def test_join_based_scoring_handles_empty_tables_and_preserves_other_columns(spark):
    examples = [
        (f"http://{word}.org/", ALLOW if i % 2 else BLOCK)
        for i, word in enumerate(WORDS[:50])
    ]
    model = fit_url_model(
        create_df(spark, examples, "url string, verdict string"), max_grams=0
    )
    pages_df = pages(spark, [None, "", "http://bater.org/"])
    conflicting_columns = "block gram key label row rows size text".split()
    wide_df = pages_df.selectExpr(
        "*", *(f"'mine' AS {column}" for column in conflicting_columns)
    )
    rows = index_by_id(filter_urls(wide_df, [], model))
    expected = index_by_id(filter_urls(pages_df, [], model))
    assert all(
        rows[page_id].asDict()
        == row.asDict() | dict.fromkeys(conflicting_columns, "mine")
        for page_id, row in expected.items()
    )
    assert filter_urls(wide_df.where("page_id < 0"), [], model).collect() == []


def test_likelihoods_match_reference_witten_bell_smoothing(spark):
    def get_transitions(string):
        padded = ["^"] * 3 + list(string.encode()) + ["$"]
        return [
            ([tuple(padded[i - order : i]) for order in range(4)], padded[i])
            for i in range(3, len(padded))
        ]

    train_strings = ["abab", "abc", "", "cé", "abab"]
    transition_counts = defaultdict(Counter)
    for contexts, symbol in (
        transition for string in train_strings for transition in get_transitions(string)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1

    def compute_probability(contexts, symbol):
        estimate = 1 / 255
        for counts in filter(None, map(transition_counts.get, contexts)):
            estimate = (counts[symbol] + len(counts) * estimate) / (
                counts.total() + len(counts)
            )
        return estimate

    examples_df = create_df(
        spark, [("one", string) for string in train_strings], "label string, url string"
    )
    (model,) = fit_markov_models(examples_df, ["one"], max_context=3, max_grams=1_000)
    test_strings = ["abab", "ba", "", "zé"]
    expected = [
        sum(
            math.log(compute_probability(*transition))
            for transition in get_transitions(string)
        )
        / len(get_transitions(string))
        for string in test_strings
    ]
    assert model.mean_log_likelihoods(test_strings) == pytest.approx(expected)


def test_classifies_held_out_urls_with_calibrated_probabilities(spark):
    rng = random.Random(15)
    spam_words = "casino win free pills bonus cheap".split()

    def generate_url(is_spam):
        subdomain = (
            "-".join(rng.sample(spam_words, 2)) if is_spam else rng.choice(WORDS)
        )
        return (
            f"https://{subdomain}.example.net/{rng.choice(WORDS)}/{rng.randrange(999)}"
        )

    noisy_examples = [
        (
            generate_url(i % 4 == 0),
            BLOCK if (i % 4 == 0) != (rng.random() < 0.05) else ALLOW,
        )
        for i in range(2_000)
    ]
    model = fit_url_model(
        create_df(spark, noisy_examples, "url string, verdict string"), max_grams=3_000
    )
    rows = index_by_id(
        filter_urls(
            pages(spark, [generate_url(i % 4 == 0) for i in range(400)]), [], model
        )
    )
    assert (
        sum(
            (row.verdict == BLOCK) == (page_id % 4 == 0)
            for page_id, row in rows.items()
        )
        >= 392
    )
    assert sum(row.block_probability for row in rows.values()) / 400 == pytest.approx(
        0.275, abs=0.05
    )


def test_likelihoods_are_independent_of_ngram_broadcast_limit(spark):
    examples_df = create_df(
        spark,
        [("one", string) for string in ("abab", "abc", "", "cé")],
        "label string, url string",
    )
    (broadcast_model,), (partitioned_model,) = (
        fit_markov_models(examples_df, ["one"], 3, max_grams)
        for max_grams in (1_000, 5)
    )
    test_strings = ["abab", "ba", "", "zé"]
    assert (
        partitioned_model.mean_log_likelihoods(test_strings).tolist()
        == broadcast_model.mean_log_likelihoods(test_strings).tolist()
    )


def test_verdicts_are_independent_of_ngram_broadcast_limit(spark):
    rng = random.Random(17)
    suffixes = ["org/en", "com/de", "com/fr", "net/de"]
    urls = [
        f"http://{rng.choice(WORDS)}.{rng.choice(suffixes)}/{rng.randrange(999)}"
        for _ in range(5_000)
    ]
    pages_df = pages(spark, [*urls, *urls[:50], *URL_CASES, ""])

    def fit_and_classify(max_grams):
        model = fit_url_model(apply_rules(pages_df, URL_RULES), max_grams=max_grams)
        return index_by_id(filter_urls(pages_df, URL_RULES, model))

    expected = fit_and_classify(500_000)
    for max_grams in (0, 200):
        actual = fit_and_classify(max_grams)
        assert (
            len(actual) == len(expected)
            and sum(actual[page_id] != row for page_id, row in expected.items()) == 0
        )


def test_handles_edge_case_urls_and_single_class_training_data(spark):
    urls = [
        None,
        "",
        "http://" + "a." * 100_000 + "net/",
        *(f"http://a.org/{i}" for i in range(9)),
    ]
    rows = filter_urls(pages(spark, urls), URL_RULES).collect()
    assert [(row.verdict, row.block_probability) for row in rows] == [(ALLOW, 0)] * len(
        urls
    )
