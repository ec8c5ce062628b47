"""Small synthetic tables in which nearly every row is an edge case. Malformed text is intentional."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import HEADER, csv_line, make_listing, make_export_lines
from tierline.functions.tiers import TIERS
from tierline.sources.schemas import LISTING_COLUMNS, NUMERIC_COLUMNS, TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2021, 3, 1, tzinfo=UTC)


def write_tables(output_dir, **tables):
    """Write every table to ``output_dir`` as Parquet; tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def _make_listings(rng):
    def make_random_listing(number, **overrides):
        year = rng.choice(
            [1900, 1989, 1990, 1996, 2006, 2009.5, 2010, 2014, 2018, 2019.5, 2021, 2022]
        )
        random_fields = {
            "year": float(year),
            "price": rng.choice(
                [
                    0.01,
                    8000,
                    8000.01,
                    14000,
                    20000,
                    30000,
                    40000,
                    44000,
                    2e5,
                    31.5 * (year - 1800),
                ]
            ),
            "odometer": rng.choice(
                [0, -0.0, 30000, 50000, 100000, 150000, 500000, rng.uniform(0, 250000)]
            ),
            "manufacturer": rng.choice(
                [
                    "bmw",
                    " BMW\t",
                    "\xa0Honda",
                    "land rover",
                    "ford",
                    "",
                    " ",
                    "o'neil",
                    None,
                ]
            ),
            "condition": rng.choice(
                ["new", "Like New ", "fair", "salvage", "unknown", "", None, None]
            ),
            "fuel": rng.choice(["gas", "GAS", "diesel", "electric", "hybrid\n", None]),
            "transmission": rng.choice(["manual", " Automatic", "other", "", None]),
            "title_status": rng.choice(["clean", "lien", "rebuilt", "Salvage", None]),
            "type": rng.choice(["SUV", "coupe", "mini-van", "wagon", "bus", None]),
            "state": rng.choice(
                ["ca"] * 8
                + ["tx", "TX", "01", "1", " ", "a/b", "é", "null", "ny", "or", "wa"]
            ),
            "lat": rng.choice([36.5, NAN, None, 95.0]),
            "description": rng.choice(["runs", "runs ", "", None]),
        }
        return make_listing(number, **{**random_fields, **overrides})

    edge_cases = [
        *({"price": price} for price in (None, NAN, 0.0, -0.0, -5.0, 200000.5, 3.7e9)),
        *({"year": year} for year in (None, NAN, 1899.0, 2022.5, -INF)),
        *({"odometer": odometer} for odometer in (None, NAN, -1.0, 500001.0, INF)),
        *(
            {"state": state}
            for state in (
                None,
                "",
                "x" * 300,
                "__HIVE_DEFAULT_PARTITION__",
                "_irregular",
            )
        ),
        *({"id": text} for text in ("", "it's", "back\\slash", "\U0001f697", "￮")),
        *({"price": 0.0} for _ in range(12)),
    ]
    rows = [make_random_listing(n) for n in range(400)] + [
        make_random_listing(1000 + n, **overrides)
        for n, overrides in enumerate(edge_cases)
    ]
    duplicates = [
        make_listing(2000 + n, lat=(None, NAN)[n % 2], long=(0.0, -0.0)[n % 3 == 0])
        for n in range(200)
    ]
    shifted_rows = [
        make_listing(3000, model="ab"),
        make_listing(3001, size="ab"),
        make_listing(3002, model="a", size="b"),
    ]
    complete_row = {
        name: 2000.0 if name in NUMERIC_COLUMNS else "x" for name in LISTING_COLUMNS
    }
    return [*rows, *duplicates, *shifted_rows, complete_row]


def _make_export_lines():
    def make_line(number, **overrides):
        return csv_line(make_listing(number, **overrides))

    well_formed_lines = [
        *(
            make_line(n, price=3000.0 * n, state=("ca", "tx", "TX")[n % 3])
            for n in range(24)
        ),
        make_line(30, description='a "quoted", back\\slashed\t\U0001f697 ' * 2000),
        make_line(
            31,
            description='"',
            model=" padded ",
            size="N/A",
            drive=" NA",
            vin="#N/A N/A",
        ),
        make_line(32, price=" +1.5e4 ", year="2015.", odometer=".5", lat="NaN"),
        make_line(33, year=None),
        make_line(34, state="null"),
        make_line(35, model="QUOTED").replace("QUOTED", '"None"'),
        make_line(36, model="QUOTED").replace("QUOTED", '""'),
        make_line(37, posting_date="ends\\"),
        "",
    ]
    malformed_lines = [
        *(
            make_line(40, price=text)
            for text in (
                "cheap",
                "1e999",
                "inf",
                "Infinity",
                " ",
                "1,5",
                "0x10",
                "1d",
                "\t1",
                "-",
            )
        ),
        make_line(41) + ",",
        make_line(42)[:-1],
        make_line(43) + '"',
        make_line(44, model="QUOTED").replace("QUOTED", '"a"b'),
        make_line(45, model="QUOTED").replace("QUOTED", '"say \\"hi\\""'),
        make_line(46, model="QUOTED").replace("QUOTED", "a\\,b"),
        *make_line(47, description="first, line\nsecond line").split("\n"),
        HEADER,
        " ",
        make_line(48),
    ]
    invalid_lines = [
        *(make_line(50) for _ in range(3)),
        make_line("50 "),
        make_line(51, id=None),
        make_line(51, id="NULL"),
        make_line(52, price=-1.0, odometer=-2.0, year=3.0, lat=90.5, long=-181.0),
        make_line(53, price=3.7e9, year=2023.0, lat=-90.0, long=180.0),
    ]
    return make_export_lines(
        {
            "sound.csv": [HEADER, *well_formed_lines],
            "damaged.csv": [HEADER, *malformed_lines],
            "invalid.csv": [HEADER, *invalid_lines],
            "header only.csv": [HEADER],
            "headless.csv": [make_line(60), make_line(1)],
            "blank first.csv": ["", HEADER, make_line(61)],
            "county.csv": [HEADER, make_line(62), make_line(63, county="kern")],
            "upper.csv": [HEADER.upper(), make_line(64)],
        }
    )


def _make_declared_facts():
    facts = {
        "columns": 26.0,
        "county_null_pct": 99.94,
        "size_null_pct": 99.63,
        "lat_null": NAN,
        "price_max": 3.7e9,
        "price_eq_0": None,
        "duplicate_ids": 0.0,
        "duplicates_excluding_identity": 199.0,
        "Rows": 1.0,
    }
    return [
        {"basis": basis, "fact": fact, "expected": expected}
        for basis in ("raw", "post_dropna", "silver")
        for fact, expected in facts.items()
    ]


def _make_score_requests():
    values = [
        2013,
        2013.0,
        2013.5,
        "2013",
        "2013.0",
        "2e3",
        "",
        1899,
        2023,
        -0.0,
        500000,
        1e300,
        True,
        None,
        [1],
        {},
    ]
    bodies = [
        *(json.dumps({"year": value, "odometer": 1000}) for value in values),
        *(json.dumps({"year": 2022, "odometer": value}) for value in values),
        *(
            json.dumps(
                {
                    "year": 1900,
                    "odometer": 0,
                    "manufacturer": text,
                    "condition": text,
                    "price": 1,
                }
            )
            for text in (
                " BMW\xa0",
                "\tGood",
                "",
                "  ",
                None,
                5,
                False,
                ["bmw"],
                "x" * 20000,
            )
        ),
        '{"Year": 2013, "odometer": 2.5E4, "type": {}, "fuel": 1}',
        ' \n{"odometer": 5, "year": 2.013e3} ',
        *(
            None,
            "",
            "{}",
            "[]",
            "null",
            "2013",
            '"{}"',
            '[{"year": 2013, "odometer": 1}]',
            '{"year": 2013, "odo',
        ),
        *(
            '{"year": 2013, "odometer": 1}' + suffix
            for suffix in (" x", "{}", ",5", "]")
        ),
        "{'year': 2013, 'odometer': 1}",
    ]
    rows = [
        {"request_id": n, "received_at": START_TIME + timedelta(hours=n), "body": body}
        for n, body in enumerate(bodies)
    ]
    return rows + rows[::3] + rows[:1] * 40


def _make_model_scores(rng, listings):
    invalid_probs = [
        None,
        [],
        [0.5, 0.5],
        [0.1, None, 0.2, 0.7],
        [NAN, 0.1, 0.1, 0.1],
        [INF, 0, 0, 0],
        [0.2] * 5,
    ]

    def make_scores(model_name, rows, splits, tiers, probs_fn):
        return [
            {
                "listing_id": row["id"],
                "model_name": model_name,
                "split": rng.choice(splits),
                "predicted_tier": rng.choice(tiers),
                "probabilities": probs_fn(),
            }
            for row in rows
        ]

    def sample_noisy_probs():
        return (
            rng.choice(invalid_probs)
            if rng.random() < 0.1
            else [rng.uniform(-0.2, 1.2) for _ in TIERS]
        )

    def sample_discrete_probs():
        return [rng.choice([0.0, -0.0, 0.5, 1.0]) for _ in TIERS]

    labels = [*TIERS, *TIERS, "budget", "Premium ", "2", None]
    mid_range = [row for row in listings if row["price"] == 15000]
    skewed_listings = [*listings, *listings[:1] * 300, {"id": "?"}]
    tied_scores = make_scores(
        "twin a", listings, ["test"], TIERS, sample_discrete_probs
    )
    return [
        *make_scores(
            "noisy",
            skewed_listings,
            ["test", "train", "val", "Test"],
            labels,
            sample_noisy_probs,
        ),
        *tied_scores,
        *({**row, "model_name": "twin b"} for row in tied_scores),
        *make_scores(
            "never luxury", listings, ["test", "train"], TIERS[:3], lambda: [0.25] * 4
        ),
        *make_scores("no probabilities", listings[:90], ["test"], TIERS, lambda: None),
        *make_scores(
            "one tier",
            mid_range[:30],
            ["test", "train"],
            ["Mid-Range"],
            sample_noisy_probs,
        ),
        *make_scores("train only", listings[:40], ["train"], TIERS, sample_noisy_probs),
        *make_scores(
            "majority_baseline", listings[:40], ["test"], TIERS, sample_noisy_probs
        ),
    ]


def _make_ordinal_scores(rng):
    probabilities = [
        0.0,
        1.0,
        0.25,
        0.5,
        0.75,
        0.9,
        0.6,
        0.1,
        -0.2,
        1.3,
        None,
        NAN,
        INF,
    ]
    columns = ("above_budget", "above_mid_range", "above_premium")
    rows = [
        {"score_id": n, "listing_id": str(n % 7), "model_name": "ab"[n % 2]}
        | {name: rng.choice(probabilities) for name in columns}
        for n in range(300)
    ]
    return [*rows, {"score_id": -1, "listing_id": "1", "model_name": "silent"}]


def _make_lineage_log(rng):
    counts = [0, 3, 4, 75, 100, 1999999, 2000000, 3 * 2**60 - 1, 3 * 2**60, 2**62]
    return [
        {
            "record_id": n * 1000,
            "run_id": rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            "stage": rng.choice(
                [
                    "ingest_bronze",
                    "drop_invalid_price",
                    "Drop_Invalid_Price",
                    "build_gold",
                ]
            ),
            "rows_in": counts[index],
            "rows_out": rng.choice(
                [None, *counts[max(index - 2, 0) : index + 1], counts[index] + 1]
            ),
            "declared_rows": rng.choice([None, 100, counts[index]]),
            "logged_at": START_TIME - timedelta(minutes=n),
        }
        for n, index in enumerate(rng.choices(range(len(counts)), k=200))
    ]


def _make_run_reports():
    models = [
        {"model": "a", "macro_f1": 0.5, "ordinal": {"quadratic_weighted_kappa": 0.1}},
        {"model": "b", "macro_f1": 0.5, "ordinal": {"quadratic_weighted_kappa": "0.9"}},
        {"model": "a", "macro_f1": 0.5, "ordinal": [0.9]},
        {"model": "c", "macro_f1": 1, "ordinal": {"quadratic_weighted_kappa": -1e-3}},
    ]
    invalid_models = [3, None, [models[0]], json.dumps(models[0])]
    invalid_models += [{"model": 5, "macro_f1": 1}, {"model": "d", "macro_f1": True}]
    original = {
        "run_metadata": {"took": 1},
        "baseline": {"macro_f1": 0.25},
        "n": 1,
        "note": None,
        "models": models,
    }
    overrides = [
        {},
        {"run_metadata": "other"},
        {"n": 1.0},
        {"n": True},
        {"n": -1, "note": "x", "extra": {"run_metadata": 1}},
        {"baseline": {}},
        {"baseline": [0.25]},
        {"models": models[::-1]},
        {"models": invalid_models + models},
        {"models": {"model": "a", "macro_f1": 1}},
        {"models": json.dumps(models)},
    ]
    payloads = [
        json.dumps({**original, **override}, sort_keys=True, indent=1)
        for override in overrides
    ]
    payloads += [
        None,
        "",
        "[]",
        "{}",
        json.dumps(original)[:-1],
        json.dumps(original) + " x",
    ]
    reruns = [(0, payload) for payload in payloads] + [
        (-5, payloads[0]),
        (len(overrides) + 1, payloads[0]),
    ]
    return [
        {
            "run_id": n,
            "rerun_of": rerun_of,
            "finished_at": START_TIME,
            "payload": payload,
        }
        for n, (rerun_of, payload) in enumerate([(None, json.dumps(original)), *reruns])
    ]


def build():
    rng = random.Random(7)
    listings = _make_listings(rng)
    tables = {
        "listings": listings,
        "export_lines": _make_export_lines(),
        "declared_facts": _make_declared_facts(),
        "score_requests": _make_score_requests(),
        "model_scores": _make_model_scores(rng, listings),
        "ordinal_scores": _make_ordinal_scores(rng),
        "lineage_log": _make_lineage_log(rng),
        "run_reports": _make_run_reports(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
