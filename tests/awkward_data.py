"""Generate a small edge-case dataset. All values, including the malformed lines, are synthetic.

Values are sampled from short lists so that ties, zero sums, duplicate keys and empty months are common.
"""

from pathlib import Path
from random import Random

from tests.builders import add_parquet_file, csv_line, make_landing_rows
from tillhouse.sources import inputs

EDGE_CASE_DATES = [
    *(
        "1899-12-31",
        "1970-01-01",
        "2000-01-01",
        "2030-01-01",
        "2030-01-02",
        "2015-02-28",
        "2015-12-31",
    ),
    *(
        "2016-01-03",
        "2016-02-28",
        "2016-02-29",
        "2016-03-01",
        "2017-01-01",
        "2017-02-28",
        "2017-03-31",
        "2017-07-04",
    ),
    *(
        "2018-02-14",
        "2018-02-15",
        "2018-03-01",
        "2018-03-31",
        "2018-07-01",
        "2018-08-31",
        "2018-12-31",
    ),
    *(
        "2019-02-14",
        "2019-02-15",
        "2019-03-01",
        "2019-03-31",
        "2019-04-14",
        "2019-04-15",
        "2019-06-30",
        "2019-12-30",
    ),
]
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " x ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
    ),
    *("é", "é", "😀", "￮"),
]
ORDER_VALUES = {
    "order_id": [*(f"o{number}" for number in range(120)), "", "O1"],
    "order_date": EDGE_CASE_DATES,
    "ship_date": EDGE_CASE_DATES,
    "ship_mode": ["Ground", "ground", "Freight", "x" * 20 + "  ", "x" * 21],
    "customer_id": [
        *(f"c{number}" for number in range(12)),
        "",
        "😀",
        "\uffee",
        "too-long-id",
    ],
    "customer_name": ["Ada", "Ada ", "Bo", *EDGE_CASE_STRINGS[:3]],
    "segment": ["Private", "Enterprise", "Enterprise", "Small Firm", ""],
    "country": ["Utopia"],
    "city": ["Burlington", "Burlington", "burlington", "Salem", ""],
    "state": ["Vermont", "Vermont", "Iowa", "Vermont "],
    "postal_code": ["05401", "00001", "5401", "", None],
    "region": [
        "Coast",
        "Coast",
        "Coast",
        "Plains",
        "Lakes",
        "Islands",
        "Frontier",
        "COAST",
    ],
    "product_id": [*(f"p{number}" for number in range(300)), ""],
    "category": ["Devices", "Devices", "Stationery", ""],
    "subcategory": ["Lamps", "Pens", "Pens "],
    "product_name": [
        *EDGE_CASE_STRINGS * 4,
        '"long", ' * 700,
        *(f"Item {number}" for number in range(700)),
    ],
    "sales": [
        "0",
        "0.05",
        "0.005",
        "10",
        "10",
        "-10",
        "33.3333",
        "99999.9999",
        "100000",
        "123456789.1234",
    ],
    "quantity": [1, 2, 0, -3, 2**31 - 1],
    "discount": ["0", "0", "0.0005", "0.2", "1"],
    "profit": ["0", "0.25", "-0.25", "0.005", "-40", "60", "-100000", "0.0001"],
}
PEOPLE = [
    *(
        ("Cora", "Coast"),
        ("Cora", "Coast"),
        (None, "Coast"),
        ("Cora", "Lakes"),
        ("", "Plains"),
    ),
    *(
        ("😀", "Islands"),
        ("\uffee", "Islands"),
        (None, "Frontier"),
        ("Nils", None),
        ("Tao", "Tundra"),
    ),
]
INVALID_FIELD_VALUES = {
    "row_id": ["9223372036854775808", "1.0", "+1", " 1", "1e3", "١٢", "-"],
    "order_date": [
        "2019-02-29",
        "2019-3-07",
        "07/03/2019",
        "0000-01-01",
        "2019-03-07 ",
    ],
    "sales": ["$12.5", "1.", ".5", "1.23456", "100000000000000", "NaN"],
    "quantity": ["2147483648", "1.5"],
    "discount": ["100000"],
}


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)

    def sample_or_null(choices, null_rate=0.02):
        return None if rng.random() < null_rate else rng.choice(choices)

    def make_order_line(row_id):
        return {
            "row_id": row_id,
            **{
                column: sample_or_null(choices)
                for column, choices in ORDER_VALUES.items()
            },
        }

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    def sample_filter_values(column):
        return sample_or_null(
            [[], rng.choices([*ORDER_VALUES[column], None, "other"], k=3)], 0.4
        )

    order_lines = with_duplicates(
        [make_order_line(2**33 + rng.randrange(4000)) for _ in range(500)]
    )
    return_flags = ["Yes", "Yes", "No", "yes", "Yes ", ""]
    returns = with_duplicates(
        [
            (
                sample_or_null(return_flags, 0.1),
                sample_or_null([*ORDER_VALUES["order_id"], "?"], 0.05),
            )
            for _ in range(120)
        ]
    )
    updated_ids = [row["row_id"] for row in order_lines[-50:]] + list(range(30))
    timestamps = [
        "2020-01-01 00:00:00",
        "2020-01-01 00:59:59",
        "2020-01-31 23:30:00",
        "2019-03-31 02:30:00",
    ]
    updates = [
        {
            "update_id": update_id,
            "changed_at": rng.choice(timestamps),
            **make_order_line(rng.choice(updated_ids)),
        }
        for update_id in range(150)
    ]
    postal_areas = [
        (
            f"{rng.randrange(5):05d}",
            city,
            state,
            sample_or_null([0, 10, 10, -(2**31)], 0.4),
        )
        for city in ("Burlington", "Salem", "")
        for state in ("Vermont", "Iowa") * 3
    ]
    filter_columns = ("segment", "region", "state", "category", "ship_mode")
    views = [
        (
            view_id,
            sample_or_null(EDGE_CASE_DATES, 0.3),
            sample_or_null(EDGE_CASE_DATES, 0.3),
            *map(sample_filter_values, filter_columns),
        )
        for view_id in range(70)
    ]

    raw_lines = [
        csv_line(row)
        for row in [
            *order_lines[::2],
            *order_lines[:5],
            make_order_line(None),
            make_order_line(-(2**63)),
        ]
    ]
    raw_lines += [
        csv_line({**make_order_line(1), column: value})
        for column, invalid_values in INVALID_FIELD_VALUES.items()
        for value in invalid_values
    ]
    header = ",".join(inputs.ORDERS.columns)
    raw_lines += ["", header, header + ",", "," * 20, "," * 21, raw_lines[0][:40]]
    raw_lines += ['"",' * 20 + '""', raw_lines[1] + '"', '"1"2' + "," * 20]
    landing_rows = [
        *make_landing_rows(raw_lines[:100], file_name="orders_1.csv"),
        *make_landing_rows(raw_lines[100:], file_name="orders_2.csv", first_id=1000),
        *make_landing_rows([header, ""], file_name="orders_3.csv", first_id=2000),
        *make_landing_rows(
            ["returned,order_id", "Yes", *map(csv_line, returns)],
            "returns",
            first_id=3000,
        ),
        *make_landing_rows(["a,b,c", *map(csv_line, PEOPLE)], "people", first_id=4000),
        *make_landing_rows(["", "person,region"], "memos", first_id=5000),
    ]

    add_parquet_file(data_dir, inputs.ORDERS, order_lines[:300])
    add_parquet_file(data_dir, inputs.ORDERS, order_lines[300:])
    add_parquet_file(data_dir, inputs.RETURNS, returns)
    return_updates = [
        (
            update_id,
            timestamps[0],
            sample_or_null(return_flags),
            sample_or_null(ORDER_VALUES["order_id"]),
        )
        for update_id in range(60)
    ]
    add_parquet_file(
        data_dir, inputs.RETURN_UPDATES, return_updates + return_updates[:5]
    )
    add_parquet_file(data_dir, inputs.PEOPLE, PEOPLE)
    add_parquet_file(data_dir, inputs.ORDER_UPDATES, with_duplicates(updates))
    add_parquet_file(data_dir, inputs.POSTAL_AREAS, with_duplicates(postal_areas))
    add_parquet_file(data_dir, inputs.DASHBOARD_VIEWS, views)
    add_parquet_file(data_dir, inputs.LANDING_LINES, landing_rows)
    return str(data_dir)


def write_empty_data(data_dir: Path) -> str:
    for table in vars(inputs).values():
        if isinstance(table, inputs.Table):
            add_parquet_file(data_dir, table, [])
    return str(data_dir)
