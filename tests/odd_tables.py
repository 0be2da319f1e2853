"""Generate small input tables dominated by edge cases: nulls, NaN, boundary values, duplicates and hot keys.

All values, including the malformed lines and JSON bodies, are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

COLUMNS = ("age", "sex", "bmi", "children", "smoker", "region", "charges")
AGES = [None, -1, 0, 1, 24, 25, 35, 35, 39, 40, 59, 60, 120, 121]
BMIS = [
    None,
    math.nan,
    math.inf,
    -0.0,
    0.0,
    18.49,
    18.5,
    22.35,
    24.99,
    25.0,
    26.0,
    26.0,
    29.99,
    30.0,
    44.685,
    900.5,
]
CHARGES = [
    None,
    math.nan,
    -math.inf,
    0.0,
    -3.0,
    0.01,
    4999.99,
    5000.0,
    15000.0,
    29999.99,
    30000.0,
    1e9,
]
CHILDREN = [None, -1, 0, 0, 0, 2]
SEXES = [
    None,
    "female",
    "female",
    " FEMALE ",
    "male",
    "",
    "prefers not to say",
    "\\N",
    'say "no", twice',
    "two\nlines",
]
SMOKERS = [None, "yes", "yes", " Yes", "no", "no", "NO  ", "yes\t", "", "former smoker"]
REGIONS = [
    *(None, "southeast", "southeast", "SouthEast ", "southwest"),
    *("RÍO", "río", "ri\u0301o", "  ", "\U0001f5fa" * 60),
]
AMOUNTS = ["0", "-100", "0.01", "100", "100", "1000", "10000", "10000", "9999999999.99"]
START_DATES = [date(2024, 2, 29), date(2025, 1, 5), date(2026, 7, 1)]
CLAIM_DATES = [
    *(
        None,
        "",
        " ",
        "2025-02-29",
        "2024-02-29",
        "02/29/2024",
        "20240229",
        " 2025-01-05 ",
        "2025-1-5",
        "0000-01-01",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-01-05T00:00",
        "2025-01-05\n",
        "13/01/2025",
        "２０２５-01-05",
    ),
    *("2025-01-05", "01/05/2025", "20250105", "2025-03-09", "2025-04-20") * 4,
]
EDGE_CASE_LINES = [
    *(
        "",
        " \t",
        "age,sex,bmi,children,smoker,region,charges",
        "-- end of page --",
        ",,,,,,",
    ),
    "35;male;26;0;no;plains;9",
    *(
        "41.0,male,26,0,no,plains,9",
        "2147483648,male,26,0,no,plains,9",
        "٤١,male,26,0,no,plains,9",
        "35,male,26",
    ),
    *(
        '+35 ,\t"Male" , 2.6e1,-0, no,"plains, upper",.5',
        '35,"",26.,0,no,"  ",9,extra',
        '35,male," 26",0,no,plains,9',
    ),
    *(
        "35,male,26,none,no,plains,$9",
        "35,male,nan,0,no,plains,NaN",
        "#35,male,26,0,no,plains,9",
    ),
]
HEADERS = [
    ["age,sex,bmi,children,smoker,region,charges"],
    ["", " \t", '\ufeff"AGE", sex ,bmi,children,smoker,region,charges'],
    ["\ufeffage,sex,bmi,children,region,smoker,charges"],
    ["age,age,bmi,children,smoker,region,charges,"],
    [],
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "null",
        "7",
        "<h1>Bad gateway</h1>",
        '{"base": "USD", "date": "2025-01-02", "rates": {"CAD": 9',
    ),
    '[{"base": "USD", "date": "2025-01-02", "rates": {"CAD": 9}}]',
    '{"base": "USD", "date": "2025-01-02", "rates": {"CAD": 9}} and more',
    '{"base": "USD", "date": "2025-01-02", "rates": {"CAD": 9}},"x":1',
    '{"base": "USD", "date": "2025-01-02", "rates": {"CAD": 9}},"end":true} junk',
    '{"base": "USD", "date": "2025-01-02", "rates": {"CAD": 9}}}',
    '{"base": "USD", "date": "2025-01-02", "rates": {"CAD": 9}',
    "{'base': 'USD', 'date': '2025-01-02', 'rates': {'CAD': 9}}",
    '{"BASE": "USD", "date": "2025-01-02", "rates": {"CAD": 9}}',
    '{"base": "USD", "date": "2025-01-02", "rates": [9]}',
    '{"base": "USD", "date": "2025-01-02", "rates": {}}',
    ' {"rates": {"CHF": 1e0, "": 2}, "extra": [1, {"a": null}], "date": "2025-01-03", "base": "USD"}\n',
]
START = datetime(2025, 1, 1)


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list]:
    """Generate rows for every input table, satisfying only the few constraints that the real data guarantees."""
    rng = random.Random(seed)
    tables = {
        **_generate_extract_tables(rng, size),
        **_generate_warehouse_tables(rng, size),
        **_generate_feed_tables(rng, size),
    }
    paid_claims = [claim_no for claim_no, *_ in tables["claim_reports"][: size // 4]]
    return tables | {"claim_payouts": _generate_payouts(rng, paid_claims, size)}


def _random_ids(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(-(2**40), 2**62), count)


def _random_person(rng: random.Random) -> dict:
    pools = {
        "age": AGES,
        "sex": SEXES,
        "bmi": BMIS,
        "children": CHILDREN,
        "smoker": SMOKERS,
        "region": REGIONS,
    }
    person = {name: rng.choice(pool) for name, pool in pools.items()}
    if rng.random() < 0.4:
        person |= {
            "age": 35,
            "bmi": 26.0,
            "smoker": rng.choice(["yes", "no"]),
            "sex": rng.choice(SEXES[:4]),
        }
    return person | {
        "charges": rng.choice([*CHARGES, *(rng.uniform(1, 40_000) for _ in CHARGES)])
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, biased toward midnight (+/- one microsecond) and whole-week intervals."""
    microsecond = timedelta.resolution
    offset = rng.choice(
        [timedelta(0), timedelta(0), microsecond, -microsecond, timedelta(hours=2.5)]
    )
    return (
        START
        + timedelta(days=rng.choice([rng.randrange(420), 7 * rng.randrange(20), 67]))
        + offset
    )


def _generate_extract_tables(rng: random.Random, size: int) -> dict[str, list]:
    landed_at = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    files = [
        (
            file_id,
            f"raw/{file_id}.csv",
            landed_at + timedelta(milliseconds=min(file_id, 3)),
        )
        for file_id in range(5)
    ]
    files += [
        (-5, "empty.csv", START),
        (6, "raw/6.CSV", datetime.max),
        (7, "raw/7.csv.tmp", datetime.max),
    ]
    files += [
        (10, "a/b/0.parquet", START),
        (11, "a/b/1.parquet", landed_at),
        (9, "a/0.parquet", landed_at),
    ]
    files += [
        (12, "a/b/_SUCCESS", landed_at + timedelta(hours=1)),
        (13, "0.parquet", START),
    ]

    lines = []
    for file_id in (0, 1, 2, 3, 4, 6, 7, 99):
        people = (_random_person(rng) for _ in range(size // 4))
        body = [
            ",".join(
                "" if person[name] is None else str(person[name]) for name in COLUMNS
            )
            for person in people
        ]
        body = [
            line.replace("nan", "NaN") for line in body if not set('"\n\\') & set(line)
        ] + EDGE_CASE_LINES
        lines += [
            (file_id, line)
            for line in HEADERS[file_id % 5] + rng.sample(body, len(body))
        ]

    batch_timestamps = [
        landed_at,
        landed_at + timedelta.resolution,
        START,
        START + timedelta(days=3),
    ]
    rows = [
        {
            "src_id": src_id,
            "file_id": rng.choice([9, 10, 11, 12, 13, 99]),
            "batch_ts": rng.choice(batch_timestamps),
        }
        | _random_person(rng)
        for src_id in _random_ids(rng, 2 * size)
    ]
    rows[0] |= {"batch_ts": START + timedelta(days=1), "age": None, "file_id": 99}
    child = {"age": 3, "bmi": 20.0, "smoker": "no", "region": "río", "charges": 1.0}
    rows[1] |= {"batch_ts": START + timedelta(days=2), **child}

    rules = [
        {
            "rule_id": rule_id,
            "column_name": rng.choice([*COLUMNS, "AGE", "src_id"]),
            "kind": rng.choice(["not_null", "between", "length", "in_set", "Between"]),
            "min_value": rng.choice([None, math.nan, 0.0, 3.0, 25.0, -math.inf]),
            "max_value": rng.choice([None, math.nan, 0.0, 6.0, 60.0, math.inf]),
            "allowed": rng.choice(
                [
                    None,
                    [],
                    [None],
                    ["yes", None, "no"],
                    ["female", "FEMALE", "southeast", ""],
                ]
            ),
            "min_share": rng.choice([None, math.nan, 0.0, 0.5, 1.0, 2.0]),
        }
        for rule_id in _random_ids(rng, 50)
    ]
    numbered_lines = [
        (line_id, *line)
        for line_id, line in zip(sorted(_random_ids(rng, len(lines))), lines)
    ]
    shuffled_lines = rng.sample(numbered_lines, len(numbered_lines))
    return {
        "landed_files": files,
        "raw_lines": shuffled_lines,
        "raw_rows": rows,
        "quality_rules": rules,
    }


def _generate_warehouse_tables(rng: random.Random, size: int) -> dict[str, list]:
    customers = [
        {
            "customer_id": rng.choice([None, *range(-3, size // 3)]),
            "ingestion_ts": rng.choice([None, START]),
        }
        | _random_person(rng)
        for _ in range(size // 3)
    ]
    regions = [(rng.choice([None, *range(8)]), name) for name in REGIONS] + [
        (1, "southwest"),
        (2, "río"),
    ]
    facts = [
        {
            "claim_id": rng.choice([None, *range(size)]),
            "customer_id": rng.choice(
                [None, 1, rng.randrange(size // 2), rng.randrange(size // 2)]
            ),
            "region_id": rng.choice([None, 1, 1, *range(10)]),
            "charges": _random_person(rng)["charges"],
            "job_version": rng.choice([None, "0.9", "ten chars!", "eleven char"]),
            "loaded_at": rng.choice(
                [None, _random_timestamp(rng), datetime(1, 1, 1), datetime.max]
            ),
        }
        for _ in range(size)
    ]
    return {
        "wh_customers": customers + customers[:30],
        "wh_regions": regions + regions[-2:],
        "wh_claims": facts + facts[:30],
    }


def _generate_feed_tables(rng: random.Random, size: int) -> dict[str, list]:
    def random_policy_id() -> int | None:
        return rng.choice(
            [
                7,
                7,
                rng.choice([None, -1]),
                *(rng.randrange(size // 6) for _ in range(4)),
            ]
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_amount() -> Decimal | None:
        return maybe_null(Decimal(rng.choice(AMOUNTS)))

    def random_arrival_time(event_time: datetime | None) -> datetime:
        allowed_lateness = timedelta(hours=48)
        delays = [
            timedelta(0),
            allowed_lateness,
            allowed_lateness + timedelta.resolution,
            timedelta(days=200),
            -timedelta(days=1),
        ]
        return (event_time or START) + rng.choice(delays)

    records = [
        {
            "record_id": record_id,
            "policy_id": random_policy_id(),
            "updated_at": maybe_null(_random_timestamp(rng)),
            "status": rng.choice(
                [None, "active", "active", " ACTIVE", "lapsed", "deleted", "Deleted "]
            ),
            "start_date": maybe_null(
                rng.choice([_random_timestamp(rng).date(), *START_DATES])
            ),
            "end_date": maybe_null(
                rng.choice(
                    [
                        _random_timestamp(rng).date(),
                        date(2025, 1, 5),
                        date(2099, 12, 31),
                    ]
                )
            ),
            "renews_policy_id": rng.choice(
                [None, random_policy_id(), random_policy_id(), rng.randrange(size // 5)]
            ),
            **_random_person(rng),
        }
        for record_id in _random_ids(rng, size)
    ]
    for duplicate, original in zip(records[: size // 4], records[size // 4 :]):
        duplicate |= original | {
            "record_id": duplicate["record_id"],
            "updated_at": rng.choice([duplicate, original])["updated_at"],
        }

    payments, claims = [], []
    for payment_id, claim_no in zip(_random_ids(rng, size), _random_ids(rng, size)):
        paid_at = maybe_null(_random_timestamp(rng))
        reported_at = maybe_null(_random_timestamp(rng))
        currency = rng.choice(
            [None, "USD", " usd", "CAD", "cad ", "EUR", "CHF", "", "ZZZ"]
        )
        policy_id = random_policy_id()
        payer_id = maybe_null(rng.randrange(3 * size))
        payments.append(
            (
                payment_id,
                policy_id,
                payer_id,
                random_amount(),
                currency,
                paid_at,
                random_arrival_time(paid_at),
            )
        )
        claim_type = rng.choice([None, "dental", " Dental", "inpatient"])
        note = rng.choice([None, 'a "long"\nnote' * 50])
        policy_id = random_policy_id()
        claim_date = rng.choice(CLAIM_DATES)
        claims.append(
            (
                claim_no,
                policy_id,
                claim_date,
                random_amount(),
                claim_type,
                reported_at,
                random_arrival_time(reported_at),
                note,
            )
        )

    rate_values = [
        None,
        "1.5",
        0,
        -1,
        True,
        [2],
        {"mid": 2},
        2,
        0.1234567890123456,
        1.25e-7,
        131.5,
        10**20,
    ]
    responses = [
        {
            "base": rng.choice(["USD", "USD", "USD", "usd", "EUR", None]),
            "date": rng.choice(
                [
                    str(_random_timestamp(rng).date()),
                    "2025-03-09",
                    "2025-03-09",
                    rng.choice(CLAIM_DATES),
                ]
            ),
            "rates": {
                code: rng.choice(rate_values) for code in ("CAD", " cad", "EUR", "USD")
            },
        }
        for _ in range(size // 4)
    ]
    bodies = [*map(json.dumps, responses), *EDGE_CASE_BODIES]
    return {
        "policy_records": records,
        "premium_payments": payments + payments[:40] + payments[:1] * size,
        "claim_reports": claims + claims[:40] + claims[:1] * size,
        "rate_responses": [
            (response_id, _random_timestamp(rng), body)
            for response_id, body in zip(_random_ids(rng, len(bodies)), bodies)
        ],
    }


def _generate_payouts(
    rng: random.Random, claim_numbers: list[int], size: int
) -> list[tuple]:
    amounts = [
        None,
        *map(Decimal, ["0", "-100", "-100", "100", "100", "900", "1000", "10000"]),
    ]
    payout_dates = [
        None,
        date.min,
        date.max,
        *(START.date() + timedelta(day) for day in range(5)),
    ]
    payouts = [
        (
            payout_id,
            rng.choice([None, 0, *rng.sample(claim_numbers, 8)]),
            rng.choice(amounts),
            rng.choice(payout_dates),
        )
        for payout_id in _random_ids(rng, size)
    ]
    return payouts + payouts[:40]
