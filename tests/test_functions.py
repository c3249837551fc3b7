from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from hazledger.functions import dates, hazards, identifiers
from hazledger.functions.text import words
from hazledger.settings import Settings, list_months_between, shift_months
from tests.builders import make_df
from tests.comparison import assert_rows_equal

TEXT_CASES = {
    hazards.normalized_un_number: {
        "un 12-34": "UN1234",
        "1234": "UN1234",
        "UN1234\n": None,
        "UN１２３４": None,
    },
    hazards.normalized_class: {
        "3 ": "3",
        "Class 9": "9",
        "2.1": "2.1",
        "10": None,
        "n/a": None,
        None: None,
    },
    hazards.says_yes: {
        " y ": True,
        "YES": True,
        "yes\n": False,
        "yeſ": False,
        None: None,
    },
    identifiers.padded_warehouse: {"5": "05", "12": "12", "123": "123", "-3": "-3"},
    words: {
        "Crème, RED\nred 2l": ["cr", "me", "red", "2l"],
        "\N{KELVIN SIGN}it": ["it"],
        "工房": [],
        None: None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function):
    cases = TEXT_CASES[function]
    text_df = make_df(spark, [(text,) for text in cases], text="string")
    assert_rows_equal(text_df.select("text", function("text")), cases.items())


def test_only_finite_positive_weights_are_valid(spark):
    weights_df = make_df(
        spark,
        [(w,) for w in (1.5, 0.0, -1.0, float("nan"), float("inf"), None)],
        weight="double",
    )
    assert_rows_equal(
        weights_df.select(
            hazards.valid_weight_or_null("weight").alias("usable")
        ).dropna(),
        [(1.5,)],
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_date_functions_are_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    # The first timestamp falls in New York's daylight saving time gap.
    timestamps_df = session.sql(
        "SELECT TIMESTAMP_NTZ '2023-03-12 02:40:00' AS one, TIMESTAMP_NTZ '2023-03-12 01:39:59.5' AS other"
    )
    result_df = timestamps_df.select(
        dates.slot_start("one", 60),
        dates.slot_start("one", 25),
        dates.month_start("one"),
        dates.month_label("one"),
        dates.seconds_between(col("one"), col("other")),
    )
    expected_slots = (datetime(2023, 3, 12, 2), datetime(2023, 3, 12, 2, 30))
    assert_rows_equal(
        result_df,
        [(*expected_slots, date(2023, 3, 1), "March 2023", Decimal("-3600.5"))],
    )


def test_month_arithmetic_clamps_to_month_end():
    assert Settings(run_date=date(2024, 2, 29)).first_date == date(2022, 2, 28)
    assert shift_months(date(2023, 12, 31), 2) == date(2024, 2, 29)
    assert list_months_between(date(2023, 12, 31), date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
