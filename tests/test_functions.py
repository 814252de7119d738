import re
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, unix_millis

from firstbill.functions import dates, numbers, text, vectors
from tests.tables import make_dataframe

NAN, INF = float("nan"), float("inf")

# In the session time zone, DST moved clocks from 00:00 to 01:00 on this date.
DST_GAP_TIMESTAMP = datetime(2018, 11, 4, 0, 30, 15, 250000)

TIMESTAMP_PATTERN = re.compile(
    r"[0-3]\d/[01]\d/[0-2]\d{3} [0-2]\d:[0-6]\d:[0-6]\d\.\d{3}", re.ASCII
)


def apply_column_function(spark, function, data_type, values):
    df = make_dataframe(spark, f"position int, x {data_type}", enumerate(values))
    return [
        value
        for _, value in sorted(df.select("position", function(col("x"))).collect())
    ]


CASES = [
    (
        text.parse_decimal_comma,
        "string",
        {"1234,5": 1234.5, " -7.25 ": -7.25, "007": 7.0, None: None},
    ),
    (
        text.parse_decimal_comma,
        "string",
        dict.fromkeys(["1.234,5", "R$ 900", "1e3", "", "1,", ",5", "1\n", "\t1"]),
    ),
    (
        text.trim_blank_to_null,
        "string",
        {" \ta b \r\n": "a b", "   ": None, "": None, "\xa0a": "\xa0a"},
    ),
    (
        text.postal_area,
        "bigint",
        {1310100: "0131", 0: "0000", 999999999: "9999", -1: None, None: None},
    ),
    (text.postal_area, "double", {1310100.0: "0131", 12345678.0: "1234"}),
    (
        text.tax_id_key,
        "string",
        {"123": "00000000123", "000": None, "1" * 12: None, "12 ": None, "": None},
    ),
    (
        lambda x: text.replace_values(x, {"JAÇANA": "JACANA"}),
        "string",
        {"JAÇANA": "JACANA", "jaçana": "jaçana", None: None},
    ),
    (numbers.finite, "double", {1.5: 1.5, NAN: None, INF: None, -INF: None}),
    (numbers.count_to_flag, "int", {0: "NAO", 1: "SIM", -1: "NAO", None: "NAO"}),
    (numbers.bit_to_flag, "int", {0: "NAO", 1: "SIM", None: "SIM"}),
    (
        lambda x: numbers.bucketize(x, (1199.99, 1999.99)),
        "double",
        {1199.98: 0, 1199.99: 1, 1999.99: 2, None: None},
    ),
    (
        dates.parse_date,
        "string",
        {"29/02/2000": date(2000, 2, 29), "10/10/1582": date(1582, 10, 10)},
    ),
    (
        dates.parse_date,
        "string",
        dict.fromkeys(["30/02/1984", "3/7/1990", "01/01/0000", "01/01/2000 ", ""]),
    ),
    (
        dates.parse_short_date,
        "string",
        {"31/12/99": date(2099, 12, 31), "01/01/2017": None},
    ),
    (
        dates.parse_instant,
        "string",
        {"04/11/2018 00:30:15.250": DST_GAP_TIMESTAMP, "04/11/2018 23:59:60.000": None},
    ),
    (
        dates.format_instant,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: "04/11/2018 00:30:15.250"},
    ),
    (
        dates.hour_start,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: datetime(2018, 11, 4), None: None},
    ),
    (dates.run_stamp, "timestamp_ntz", {datetime(2018, 11, 3, 23): "20181104_00"}),
    (
        lambda x: unix_millis(dates.as_event_time(x)),
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: 1541291415250},
    ),
]


@pytest.mark.parametrize(("function", "kind", "expected"), CASES)
def test_column_functions_return_expected_values(spark, function, kind, expected):
    assert apply_column_function(spark, function, kind, expected) == list(
        expected.values()
    )


def parse_timestamp_strict(value: str) -> datetime | None:
    try:
        return datetime.strptime(value, "%d/%m/%Y %H:%M:%S.%f")
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.from_regex(TIMESTAMP_PATTERN, fullmatch=True), min_size=20))
def test_parse_instant_matches_strptime(spark, texts):
    assert apply_column_function(spark, dates.parse_instant, "string", texts) == [
        parse_timestamp_strict(value) for value in texts
    ]


def test_vector_functions_match_for_dense_and_sparse_inputs(spark):
    dense = Vectors.dense(0, 3000.1, 0, -4)
    sparse = Vectors.sparse(4, [1, 3], [3000.1, -4])
    df = spark.createDataFrame([(dense,), (sparse,)], ["v"])
    for indices, values, distance_to_self, distance_to_other in df.select(
        vectors.nonzero_positions(col("v")),
        vectors.nonzero_values(col("v")),
        vectors.euclidean_distance(col("v"), np.array([0, 3000.1, 0, -4])),
        vectors.euclidean_distance(col("v"), np.array([3, 3000.1, 0, 0])),
    ).collect():
        assert (indices, values) == ([1, 3], [3000.1, -4.0])
        assert (distance_to_self, distance_to_other) == (0.0, pytest.approx(5))
