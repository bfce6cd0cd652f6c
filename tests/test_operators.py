"""Tests that compare the reusable operators with plain Python reference implementations."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

from pyspark.sql.functions import desc

from tests.builders import make_dataframe, values
from tests.compare import sort_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import check_key_integrity
from tillhouse.operators.lookups import lookup_first_match
from tillhouse.operators.numbering import with_dense_key, with_position
from tillhouse.operators.rollups import totals_by_level
from tillhouse.sources.table import Table


def test_dense_keys_are_contiguous_and_independent_of_partitioning(spark):
    members_df = spark.range(40_000).selectExpr("string(id) AS name")
    keyed_rows = sort_rows(with_dense_key(members_df.coalesce(1), "key", after=10))
    assert sorted(key for key, _ in keyed_rows) == list(range(11, 40_011))
    assert (
        sort_rows(with_dense_key(members_df.repartition(7), "key", after=10))
        == keyed_rows
    )


def test_positions_are_contiguous_across_slices(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = ["hot"] * 1000 + [None] * 700 + [f"k{i % 90}" for i in range(300)]
    df = make_dataframe(
        spark,
        {"key": "string", "score": "int"},
        [(key, score) for score, key in enumerate(keys)],
    )
    key_counts, expected = defaultdict(int), []
    for score, key in reversed(list(enumerate(keys))):
        key_counts[key] += 1
        expected.append((key, score, key_counts[key]))
    assert sort_rows(with_position(df, ["key"], [desc("score")], "place")) == sort_rows(
        expected
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [f"c{i}" for i in Random(2).sample(range(600), 600)]
    star = ["hub", *(f"s{i}" for i in range(200))]
    ring = ["", "r1", "r2"]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in star),
        *pairwise(ring * 2),
        ("alone", "alone"),
        (None, "x"),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_dataframe(spark, {"a": "string", "b": "string"}, edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_totals_by_level_match_separate_aggregations(spark):
    rng = Random(3)
    schema = {
        "x": "string",
        "y": "int",
        "z": "string",
        "who": "string",
        "what": "string",
        "amount": "int",
    }
    choices = [
        ["a", "b", None],
        [1, 2, None],
        ["", "u", None],
        [*"pqrstu", None],
        [*"pq", None],
        [1, 5, None],
    ]
    rows = [
        dict(zip(schema, map(rng.choice, choices), strict=True)) for _ in range(150)
    ]
    levels = {
        "-".join(("by", *subset)): subset
        for size in range(4)
        for subset in combinations("xyz", size)
    }

    groups = defaultdict(list)
    for name, group_columns in levels.items():
        for row in rows:
            groups[
                name,
                *(row[column] if column in group_columns else None for column in "xyz"),
            ].append(row)
    expected = [
        (*key, sum(row["amount"] or 0 for row in group))
        + tuple(
            len({row[column] for row in group} - {None}) for column in ("who", "what")
        )
        for key, group in groups.items()
    ]
    actual_df = totals_by_level(
        make_dataframe(spark, schema, rows),
        levels,
        ["amount"],
        {"people": "who", "things": "what"},
    )
    assert sort_rows(actual_df) == sort_rows(expected)


def test_lookup_returns_first_match_and_preserves_all_rows(spark):
    df = make_dataframe(spark, {"key": "string"}, [("a",), ("a",), ("b",), (None,)])
    lookup_df = make_dataframe(
        spark,
        {"key": "string", "value": "int"},
        [("a", 2), ("a", 1), ("a", 1), (None, 9)],
    )
    assert sort_rows(lookup_first_match(df, lookup_df, ["key"], ["value"])) == [
        ("a", 1),
        ("a", 1),
        ("b", None),
        (None, None),
    ]


def test_key_integrity_detects_each_violation_type(spark):
    colour_schema = {"colour_id": "int", "name": "string", "note": "string"}
    colours = Table("colours", colour_schema, "colour_id", optional=("note",))
    items = Table(
        "items",
        {"item_id": "bigint", "colour_id": "int"},
        "item_id",
        references={"colour_id": "colours"},
    )
    sizes = Table("sizes", {"size_id": "int"}, "size_id")
    report_df = check_key_integrity(
        [
            (
                colours,
                make_dataframe(
                    spark, colours, [(1, "red", None), (1, "rose", None), (2, None, "")]
                ),
            ),
            (
                items,
                make_dataframe(
                    spark, items, [(1, 1), (2, 7), (3, 7), (4, None), (None, 2)]
                ),
            ),
            (sizes, sizes.empty(spark)),
        ]
    )
    assert sorted(values(report_df)) == [
        ("colours", 3, 1, 1, 1),
        ("items", 5, 0, 2, 0),
        ("sizes", 0, 0, 0, 0),
    ]


def test_key_integrity_is_exact_for_sparse_negative_and_null_keys(spark):
    colours = Table("colours", {"colour_id": "bigint"}, "colour_id")
    items = Table(
        "items",
        {"item_id": "bigint", "colour_id": "bigint"},
        "item_id",
        references={"colour_id": "colours"},
    )
    parent_keys = [-(2**63), -65, -64, -1, -1, 0, 63, 63, 63, 64, 2**63 - 1, None, None]
    orphan_keys = [-(2**63) + 63, -63, -2, 1, 127, 2**40, 2**63 - 2]
    item_rows = [(i * 1000, key) for i, key in enumerate(parent_keys + orphan_keys * 2)]
    report_df = check_key_integrity(
        [
            (colours, make_dataframe(spark, colours, zip(parent_keys))),
            (items, make_dataframe(spark, items, item_rows)),
        ]
    )
    assert sorted(values(report_df)) == [
        ("colours", 13, 3, 2, 7),
        ("items", 27, 0, 2, 0),
    ]
