from datetime import UTC, date, datetime

from shoptrail.functions.clock import utc_date, utc_hour, utc_week
from tests.shop import table
from tests.support import assert_rows_equal


def test_utc_truncation_ignores_session_time_zone_and_handles_pre_epoch(spark):
    sunday_night = datetime(2025, 3, 9, 23, 59, 59, 999_999, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    df = table(spark, "time timestamp", zip([sunday_night, before_epoch, None]))
    assert_rows_equal(
        df.select(utc_date("time"), utc_hour("time"), utc_week("time")),
        [
            (date(2025, 3, 9), datetime(2025, 3, 9, 23), date(2025, 3, 3)),
            (date(1969, 12, 31), datetime(1969, 12, 31, 23), date(1969, 12, 29)),
            (None, None, None),
        ],
    )
