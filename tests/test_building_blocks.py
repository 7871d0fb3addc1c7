"""Test row numbering, running values, connected components and edit-distance joins against brute-force results."""

import itertools
import random
from collections import defaultdict

import pytest

from cardmart import scratch
from cardmart.operators import sequences
from cardmart.operators.components import connected_components, link_by_shared_token
from cardmart.operators.numbering import number_rows
from cardmart.operators.similarity import (
    match_nearest_entries,
    link_keys_within_one_edit,
)
from tests.support import (
    assert_same_rows,
    edit_distance,
    get_executed_plan,
    find_connected_components,
    create_df,
)


@pytest.fixture
def many_small_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def _random_words(rng, count, max_length):
    return sorted(
        {
            "".join(rng.choices("añ🛒 ", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.usefixtures("many_small_partitions")
@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_numbers_are_gapless_and_ordered_across_partitions(spark, size):
    ids = random.Random(size).sample(range(-(2**61), 2**61), size)
    numbered_df = number_rows(
        create_df(spark, zip(ids), "id bigint").repartition(5),
        ["id"],
        "number",
        start=2**40,
    )
    assert_same_rows(numbered_df, zip(sorted(ids), itertools.count(2**40)))


@pytest.mark.usefixtures("many_small_partitions")
@pytest.mark.parametrize(("min_hot_rows", "is_sliced"), [(10, True), (10_000, False)])
def test_running_values_carry_across_hot_key_slices(
    spark, monkeypatch, min_hot_rows, is_sliced
):
    monkeypatch.setattr(sequences, "MIN_HOT_ROWS", min_hot_rows)
    rng = random.Random(1)
    keys = ["hot"] * 900 + [None] * 400 + [f"cold {i % 60}" for i in range(200)]
    rows = [
        (key, rng.randrange(3), index, index if rng.random() < 0.004 else None)
        for index, key in enumerate(keys)
    ]
    expected, history = [], defaultdict(list)
    for key, day, index, value in sorted(rows, key=lambda row: row[1:3]):
        non_null_values = [
            prior_value for _, prior_value in history[key] if prior_value is not None
        ]
        previous = history[key][-1][0] if history[key] else None
        expected.append(
            (
                key,
                day,
                index,
                value,
                len(history[key]) + 1,
                non_null_values[-1] if non_null_values else None,
                previous,
            )
        )
        history[key].append((index, value))

    df = create_df(spark, rows, "key string, day int, at int, value int")
    result_df = sequences.add_running_values(
        df, ["key"], ["day", "at"], last_value="value", previous="at"
    )
    assert_same_rows(result_df, expected)
    assert ("_slice" in get_executed_plan(result_df)) == is_sliced


def _compute_components(spark, nodes, edges_df):
    members = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, zip(nodes), "node bigint"), "node", edges_df
    ).collect():
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = [(node, node + 1) for node in range(150)]
    star = [(200, leaf) for leaf in range(201, 400)]
    edges = (
        chain
        + star
        + [(500, 500)]
        + [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(160)]
    )
    assert _compute_components(
        spark, range(900), create_df(spark, edges, "a bigint, b bigint")
    ) == find_connected_components(range(900), edges)


def test_isolated_nodes_form_singleton_components(spark):
    assert _compute_components(
        spark, [1, 2], create_df(spark, [], "a bigint, b bigint")
    ) == find_connected_components([1, 2], [])


def test_links_nodes_by_shared_token_without_enumerating_all_pairs(spark):
    node_tokens_df = create_df(
        spark,
        [(node, "common") for node in range(100)] + [(200, "own")],
        "node bigint, token string",
    )
    edges = link_by_shared_token(node_tokens_df, "node", "token").collect()
    assert len(edges) <= 100
    assert find_connected_components([*range(100), 200], edges) == {
        frozenset(range(100)),
        frozenset([200]),
    }


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    rng = random.Random(4)
    keys = [(group, word) for group in (1, 2) for word in _random_words(rng, 90, 7)]
    one_edit_pairs = {
        (left, right)
        for (left, (left_group, left_word)), (
            right,
            (right_group, right_word),
        ) in itertools.permutations(enumerate(keys), 2)
        if left_group == right_group and edit_distance(left_word, right_word) == 1
    }
    df = create_df(
        spark,
        [(node, *key) for node, key in enumerate(keys)],
        "node bigint, trade int, word string",
    )
    links = set(
        map(tuple, link_keys_within_one_edit(df, "node", "trade", "word").collect())
    )
    assert links <= one_edit_pairs
    assert find_connected_components(
        range(len(keys)), links
    ) == find_connected_components(range(len(keys)), one_edit_pairs)


def test_detects_single_edit_at_every_position_of_long_key(spark):
    word = "".join(random.Random(5).choices("abcdefgh", k=200))
    variants = [
        word[:pos] + inserted + word[pos + num_deleted :]
        for pos in range(200)
        for inserted, num_deleted in [("", 1), ("z", 1), ("z", 0)]
    ]
    variants += [word + "z", "z" + word[1:-1] + "z"]
    rows = [(2 * pair, pair, word) for pair in range(len(variants))]
    rows += [(2 * pair + 1, pair, variant) for pair, variant in enumerate(variants)]
    links_df = link_keys_within_one_edit(
        create_df(spark, rows, "node bigint, pair int, word string"),
        "node",
        "pair",
        "word",
    )
    assert_same_rows(
        links_df.distinct(),
        [(2 * pair + 1, 2 * pair) for pair in range(len(variants) - 1)],
    )


@pytest.mark.parametrize("reach", [1, 2])
def test_nearest_entries_match_brute_force(spark, reach):
    rng = random.Random(6)
    words = _random_words(rng, 400, 11)
    entries = list(enumerate(_random_words(rng, 40, 10)))
    expected = []
    for word in words:
        neg_distance, entry_id = max(
            (-edit_distance(word, entry), entry_id) for entry_id, entry in entries
        )
        expected.append(
            (1, word, entry_id, -neg_distance)
            if -neg_distance <= reach
            else (1, word, None, None)
        )
    keys_df = create_df(
        spark, [(1, word) for word in words] + [(2, "a")], "list int, word string"
    )
    entries_df = create_df(
        spark, [(1, *entry) for entry in entries], "list int, id bigint, word string"
    )
    assert_same_rows(
        match_nearest_entries(keys_df, entries_df, "list", "word", reach),
        [*expected, (2, "a", None, None)],
    )


@pytest.mark.usefixtures("many_small_partitions")
def test_small_graph_iterations_do_not_write_one_file_per_shuffle_partition(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "16"})
    file_counts, original_write = [], scratch._written
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    def write_and_count_files(df, path):
        written_df = original_write(df, path)
        file_counts.append(len(written_df.inputFiles()))
        return written_df

    monkeypatch.setattr(scratch, "_written", write_and_count_files)
    edges_df = spark.range(200).where("id % 4 > 0").selectExpr("id - 1 AS a", "id AS b")
    assert (
        connected_components(spark.range(200), "id", edges_df)
        .select("component")
        .distinct()
        .count()
        == 50
    )
    assert max(file_counts[1:-1]) == 2
