from datetime import datetime

from pyspark.sql.functions import array, col

from draftmill.functions import dates, labels, names, numbers
from draftmill.functions.literals import create_local_dataframe

ACUTE = "\N{COMBINING ACUTE ACCENT}"


def evaluate(spark, column_fn, inputs, data_type="string") -> dict:
    df = create_local_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", column_fn(col("x"))).collect())


def assert_evaluates_to(spark, column_fn, cases: dict, data_type="string") -> None:
    assert evaluate(spark, column_fn, cases, data_type) == cases


def test_printed_number_parses_valid_input_and_nulls_invalid_input(spark):
    valid_cases = {
        ".45": 0.45,
        "1,204.0": 1204.0,
        " -3. ": -3.0,
        "+1e3": 1000.0,
        "1e308": 1e308,
    }
    invalid_inputs = [
        "",
        "-",
        ".",
        "4.1*",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "5\n",
        "٣",
        None,
    ]
    assert_evaluates_to(
        spark, numbers.printed_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_decimal_number_rejects_thousands_separators(spark):
    assert_evaluates_to(spark, numbers.decimal_number, {"1,204": None, " 12.5 ": 12.5})


def test_whole_number_rejects_fractions_and_overflow(spark):
    cases = {
        0.0: 0,
        -7.0: -7,
        1.5: None,
        2.0**31 - 1: 2**31 - 1,
        2.0**31: None,
        None: None,
    }
    assert_evaluates_to(spark, numbers.whole_number, cases, "double")


def test_weighted_sum_adds_left_to_right_and_propagates_null(spark):
    df = create_local_dataframe(
        spark, [(1e16, 1.0, 1e16), (1.0, None, 1.0)], "a double, b double, c double"
    )
    totals_df = df.select(numbers.weighted_sum({"a": 1, "c": -1, "b": 1}))
    assert [row[0] for row in totals_df.collect()] == [1.0, None]


def test_match_key_uses_first_two_tokens(spark):
    cases = {
        "Ada Stone Jr.": "Ada Stone",
        "Solo": "Solo ",
        "Solo  Two": "Solo ",
        " Lee": " Lee",
        "": " ",
    }
    assert_evaluates_to(spark, names.match_key, cases | {None: None})


def test_ascii_fold(spark):
    cases = {
        "José Núñez": "Jose Nunez",
        f"Jose{ACUTE}{ACUTE}": "Jose",
        "Đorđe Łukasz Yıldız": "Dorde Lukasz Yildiz",
        "Þór Ægir Œuf Straße ǿ ǽ": "Thor AEgir OEuf Strasse o ae",
        "Nguyễn  O’Neil": "Nguyen  O’Neil",
        f"Андрей Ё и{ACUTE} 王 ά": f"Андрей Ё и{ACUTE} 王 ά",
        None: None,
    }
    assert_evaluates_to(spark, names.ascii_fold, cases)
    assert_evaluates_to(
        spark, names.ascii_fold, {folded: folded for folded in cases.values()}
    )


def test_name_normalization(spark):
    cases = {
        " D'Á.J.  Bo  Jr. ": "daj bo",
        "Jr.": "jr",
        "Bo Jr III": "bo jr",
        "Ivo Xiv": "ivo xiv",
        ".": "",
    }
    assert_evaluates_to(spark, names.normal_name, cases)


def test_extracts_player_and_team_from_bracket_label(spark):
    cases = {
        "Ada Stone (BOS - PG,SG) DTD": ["Ada Stone", "BOS"],
        "Cy Hart-Lane (NY - C)": ["Cy Hart-Lane", "NY"],
        "Dee Fox (LAL)": ["Dee Fox", "LAL)"],
        "Al(Big) Bo (QKF - C)": ["Al(Big) Bo", "Big) Bo "],
        "Solo": ["Solo", None],
        None: [None, None],
    }
    assert_evaluates_to(
        spark,
        lambda x: array(
            labels.extract_bracket_label_player(x), labels.extract_bracket_label_team(x)
        ),
        cases,
    )


def test_splits_label_on_last_word(spark):
    cases = {
        "Bo Reed Jr. KC": ["Bo Reed Jr.", "KC"],
        "Solo": ["Solo", None],
        None: [None, None],
    }
    assert_evaluates_to(
        spark,
        lambda x: array(labels.strip_last_word(x), labels.extract_last_word(x)),
        cases,
    )


def test_unwrap_roster_entry(spark):
    cases = {
        "Player(Ana 😀)": "Ana 😀",
        "Player()": "",
        "abc": "",
        "": "",
        "123456789": "8",
        None: None,
    }
    assert_evaluates_to(spark, labels.unwrap_roster_entry, cases)


def test_run_timestamps_ignore_session_timezone_dst(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 5)
    assert_evaluates_to(
        spark,
        dates.hour_start,
        {dst_gap_timestamp: datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    midnight = dates.run_timestamp_literal(datetime(2024, 3, 10))
    elapsed_seconds = {datetime(2024, 3, 10, 4): 4 * 3600}
    assert_evaluates_to(
        spark,
        lambda x: dates.seconds_between(midnight, x),
        elapsed_seconds,
        "timestamp_ntz",
    )
