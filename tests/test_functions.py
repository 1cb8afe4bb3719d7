"""Property-based tests that compare the SQL expression builders with their Python equivalents."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.functions import clock, expressions, parsing
from tests.support.frames import to_tuples

few_examples = settings(max_examples=20, deadline=None, database=None)
days_of_a_month = st.dates(date(2024, 2, 20), date(2024, 3, 10))


def evaluate_sql(spark, *sql_exprs: str) -> tuple:
    [row] = to_tuples(
        spark.sql(
            "SELECT "
            + ", ".join(f"{expr} AS value_{n}" for n, expr in enumerate(sql_exprs))
        )
    )
    return row


@few_examples
@given(listed=st.sets(days_of_a_month), asked=st.lists(days_of_a_month, min_size=5))
def test_latest_date_on_or_before(spark, listed, asked):
    actual = evaluate_sql(
        spark,
        *(clock.latest_on_or_before(listed, clock.date_literal(day)) for day in asked),
    )
    assert actual == tuple(
        max((candidate for candidate in listed if candidate <= day), default=None)
        for day in asked
    )


@few_examples
@given(moment=st.datetimes())
def test_period_start_aligns_to_time_bucket_boundary(spark, moment):
    interval = timedelta(minutes=5)
    timestamp_sql = f"TIMESTAMP_NTZ '{moment.isoformat()}'"
    expected = moment.replace(minute=moment.minute // 5 * 5, second=0, microsecond=0)
    assert evaluate_sql(
        spark,
        clock.period_start(clock.time_bucket_index(timestamp_sql, interval), interval),
    ) == (expected,)


@few_examples
@given(text=st.text(st.sampled_from("a'\"\\\n%_Ё${}:")) | st.just("${spark.master}"))
def test_text_literal_escapes_special_characters(spark, text):
    assert evaluate_sql(spark, expressions.text_literal(text)) == (text,)


@few_examples
@given(
    amount=st.decimals("-9999999999999999.99", "9999999999999999.99", places=2),
    moment=st.datetimes(),
)
def test_amounts_timestamps_and_dates_round_trip(spark, amount, moment: datetime):
    moment = moment.replace(microsecond=0)
    parsed = evaluate_sql(
        spark,
        parsing.parse_amount(f"'{amount}'".replace(".", ",")),
        parsing.parse_time(f"'{moment}'"),
        parsing.parse_day_first_date(f"'{moment:%d%m}{moment.year:04}'"),
    )
    assert parsed == (amount, moment, moment.date())
