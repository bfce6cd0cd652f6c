"""Tests for the data cleaning jobs against hand-computed results."""

from tests.builders import make_dataframe, line, orders, values
from tillhouse.quality import postal_codes, product_ids, spellings
from tillhouse.sources.inputs import POSTAL_AREAS


def test_repairs_only_null_postal_codes_of_known_towns(spark):
    locations = [
        ("Burlington", "Vermont", None),
        ("Burlington", "Vermont", ""),
        ("Burlington", "Iowa", None),
    ]
    lines_df = orders(
        spark,
        *(
            line(1, city=city, state=state, postal_code=code)
            for city, state, code in locations
        )
    )
    repaired_df = postal_codes.repair_known_towns(lines_df)
    assert values(repaired_df, "postal_code") == ["05401", "", None]
    assert values(postal_codes.repair_known_towns(repaired_df)) == values(repaired_df)


def test_fills_postal_code_from_most_populous_area_without_summing_duplicates(spark):
    populations = [("1", None), ("2", 6), ("2", 6), ("4", 10), ("3", 10)]
    areas_df = make_dataframe(
        spark,
        POSTAL_AREAS,
        [
            (code, "Boston", "Massachusetts", population)
            for code, population in populations
        ],
    )
    lines_df = orders(
        spark,
        line(1, postal_code=None),
        line(2),
        line(3, city="Salem", postal_code=None),
    )
    filled_df = postal_codes.fill_by_population(lines_df, areas_df).orderBy("row_id")
    assert values(filled_df, "postal_code", "was_filled") == [
        ("3", True),
        ("02108", False),
        (None, False),
    ]


def test_restores_leading_zeros_only_for_unambiguous_match_within_town(spark):
    codes = ["00501", "00501", "07", "007"]
    areas_df = make_dataframe(
        spark, POSTAL_AREAS, [(code, "Boston", "Massachusetts", 1) for code in codes]
    )
    lines = [
        line(1, postal_code="501"),
        line(2, postal_code="7"),
        line(3, city="Salem", postal_code="501"),
    ]
    restored_df = postal_codes.restore_leading_zeros(
        orders(spark, *lines), areas_df
    ).orderBy("row_id")
    assert values(restored_df, "postal_code", "was_restored") == [
        ("00501", True),
        ("7", False),
        ("501", False),
    ]


def test_standardizes_to_most_frequent_spelling(spark, target):
    regions = ["Coast", "Coast", "COAST", " coast", "Lakes", None]
    lines_df = orders(
        spark, *(line(row_id, region=region) for row_id, region in enumerate(regions))
    )
    cleaned_df = spellings.publish_standardized(lines_df, target, ["region"]).read(
        spellings.STANDARDIZED_LINES
    )
    assert values(cleaned_df.orderBy("row_id"), "region") == ["Coast"] * 4 + [
        "Lakes",
        None,
    ]


def test_product_variants_are_ranked_by_frequency(spark):
    lines_df = orders(
        spark,
        *(
            line(1, product_name=name)
            for name in ["Stool", "Stool", "Lamp", "Desk", None]
        )
    )
    variant_numbers = values(
        product_ids.product_variants(lines_df), "product_name", "variant_no"
    )
    assert dict(variant_numbers) == {"Stool": 1, "Desk": 2, "Lamp": 3}


def test_identity_groups_link_ids_transitively_by_non_null_name(spark):
    pairs = [
        ("c", "Lamp"),
        ("b", "Lamp"),
        ("b", ""),
        ("a", ""),
        ("a", None),
        ("d", None),
        (None, "Lamp"),
    ]
    lines_df = orders(
        spark,
        *(
            line(1, product_id=product_id, product_name=name)
            for product_id, name in pairs
        )
    )
    groups = sorted(values(product_ids.build_identity_groups(lines_df)))
    assert groups == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 0),
    ]


def test_spelling_tiebreak_prefers_well_formatted_variant(spark):
    lines_df = orders(
        spark, *(line(1, city=city) for city in [" salem", "SALEM", "Salem", "Salem "])
    )
    assert (
        values(spellings.spelling_variants(lines_df, ["city"]), "standard")
        == ["Salem"] * 3
    )
