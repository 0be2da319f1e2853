import math

from coverstar.sources.csv_lines import parse_lines
from tests.helpers import assert_same_rows, make_df, get_executed_plan

# Synthetic CSV lines, many deliberately malformed, mapped to (expected values, is_corrupt).
PARSE_CASES = {
    "19,female,27.9,0,yes,islands,9.5": (
        (19, "female", 27.9, 0, "yes", "islands", 9.5),
        False,
    ),
    "19, Female,\t27.9 , 0, yes, islands, 9.5\r": (
        (19, "Female", 27.9, 0, "yes", "islands", 9.5),
        False,
    ),
    '+19,"",2.79e1,-0, " yes ","a, ""b""",NaN': (
        (19, None, 27.9, 0, " yes ", 'a, "b"', math.nan),
        False,
    ),
    ",,,,,,": ((None,) * 7, False),
    "19.0,male,27.9,none,no,islands,$9": (
        (None, "male", 27.9, None, "no", "islands", None),
        True,
    ),
    "2147483648,male,27.9,٣,no,islands,9": (
        (None, "male", 27.9, None, "no", "islands", 9.0),
        True,
    ),
    "19,male,27.9": ((19, "male", 27.9, None, None, None, None), True),
    "19,male,27.9,0,no,islands,9,": ((19, "male", 27.9, 0, "no", "islands", 9.0), True),
    "19;male;27.9;0;no;islands;9": ((None,) * 7, True),
    "19,male,27.9,0,no,"
    + "x" * 100_000
    + ",9": ((19, "male", 27.9, 0, "no", "x" * 100_000, 9.0), False),
    "19,male,27.9,0,no,islands,9"
    + ",x" * 30_000: ((19, "male", 27.9, 0, "no", "islands", 9.0), True),
    '19,male,27.9,0,no,"'
    + "x," * 30_000
    + '",9': ((19, "male", 27.9, 0, "no", "x," * 30_000, 9.0), False),
    '19,ma"le,27.9,0,no,"a,b",9'
    + "," * 30_000: ((19, 'ma"le', 27.9, 0, "no", "a,b", 9.0), True),
}


def test_parses_fields_by_position_and_skips_blank_lines(spark):
    lines_df = make_df(
        spark, enumerate([*PARSE_CASES, "", " \t "]), "number int, line string"
    )
    expected = [
        (n, *values, line if is_corrupt else None)
        for n, (line, (values, is_corrupt)) in enumerate(PARSE_CASES.items())
    ]
    assert_same_rows(parse_lines(lines_df), expected)


def test_filter_does_not_duplicate_csv_parsing(spark):
    lines_df = spark.range(3).selectExpr("string(id) AS line")
    assert (
        get_executed_plan(
            parse_lines(lines_df).filter("age > 0 AND bmi > 0 AND charges > 0")
        ).count("from_csv(")
        == 1
    )
