import random
import re

from tests.support import (
    HEADER,
    csv_line,
    create_df,
    make_listing,
    make_export_lines,
    collect_rows,
)
from tierline.operators.csv_lines import (
    NULL_TOKENS,
    merge_multiline_records,
    malformed_lines,
    parse_files,
    typed_rows,
)
from tierline.sources.schemas import LISTING_COLUMNS, NUMERIC_COLUMNS

# Synthetic text fragments that exercise CSV parser edge cases.
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    " ",
    "a",
    "#",
    "\t",
    "\x00",
    "\r",
    "é",
    "\U0001f697",
    "NA",
]


def parse_line_strict(line):
    """Parse one CSV line character by character. Return its fields, or None if the quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char if char != '"' else ""
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def test_listings_round_trip_through_csv(spark):
    rng = random.Random(2)
    text_columns = [name for name in LISTING_COLUMNS[1:] if name not in NUMERIC_COLUMNS]

    def random_text():
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(2, 9)))

    listings = [
        make_listing(
            n,
            price=rng.uniform(-1e20, 1e20),
            **{name: random_text() for name in text_columns},
        )
        for n in range(200)
    ]
    lines_df = create_df(
        spark,
        "export_lines",
        make_export_lines({"a.csv": [HEADER, *map(csv_line, listings)]}),
    )
    expected = [
        {name: None if value in NULL_TOKENS else value for name, value in row.items()}
        for row in listings
    ]
    assert (
        collect_rows(
            typed_rows(parse_files(lines_df))
            .orderBy("line_id")
            .select(*LISTING_COLUMNS)
        )
        == expected
    )


def test_parsing_fuzzed_lines_matches_strict_parser(spark):
    rng = random.Random(3)
    template = csv_line(make_listing(1, model="<model>", posting_date="<date>"))

    def random_text():
        return "".join(rng.choices(CSV_FRAGMENTS[:6], k=rng.randrange(4)))

    records = make_export_lines(
        {
            "a.csv": [
                HEADER,
                *(
                    template.replace("<model>", random_text()).replace(
                        "<date>", random_text()
                    )
                    for _ in range(3000)
                ),
            ]
        }
    )
    parsed = parse_files(create_df(spark, "export_lines", records))
    reference_fields = {
        record["line_id"]: parse_line_strict(record["line"]) or []
        for record in records[1:]
    }
    expected = {
        line_id: [
            None if field in NULL_TOKENS else field for field in (fields[7], fields[25])
        ]
        for line_id, fields in reference_fields.items()
        if len(fields) == 26
    }
    assert 300 < len(expected) < 2700
    assert {
        row["line_id"]: [row["model"], row["posting_date"]]
        for row in collect_rows(typed_rows(parsed))
    } == expected
    assert {
        row["line_id"] for row in collect_rows(malformed_lines(parsed))
    } == reference_fields.keys() - expected.keys()


def assert_records_round_trip(spark, files):
    lines = make_export_lines(
        {name: "\n".join(records).split("\n") for name, records in files.items()}
    )
    merged = collect_rows(
        merge_multiline_records(create_df(spark, "export_lines", lines)).orderBy(
            "line_id"
        )
    )
    assert [(row["file_name"], row["line"]) for row in merged] == [
        (name, record) for name in files for record in files[name]
    ]


def test_merges_multiline_records_of_any_length_and_isolates_unbalanced_quotes(spark):
    def make_record(listing_id, n_lines, **overrides):
        return csv_line(
            make_listing(
                listing_id,
                description="\n".join(['a, "b"'] + [""] * (n_lines - 1)),
                **overrides,
            )
        )

    unbalanced = make_record(9, 1) + '"'
    # When this line repeats, each inner occurrence could either close the previous record or open the next one.
    ambiguous = "," * 13 + '"' + "," * 12
    files = {
        "two strays.csv": [
            HEADER,
            make_record(1, 3),
            make_record(2, 1),
            make_record(3, 2),
            unbalanced,
            make_record(4, 1),
            unbalanced,
        ],
        "one stray.csv": [
            HEADER,
            unbalanced,
            *(make_record(n, 2) for n in range(5)),
            unbalanced,
            make_record(6, 1),
        ],
        "long.csv": [
            HEADER,
            make_record(7, 1000),
            make_record(8, 3, model="two\nfields"),
        ],
        "chain.csv": [
            HEADER,
            f"{ambiguous}\n{ambiguous}",
            f"{ambiguous}\n{ambiguous}",
            ambiguous,
        ],
    }
    assert_records_round_trip(spark, files)
