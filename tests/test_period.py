from datetime import date, timedelta

import pytest

from tallyhouse import SALES, ReportingPeriod, cli
from tallyhouse.period import DEFAULT_PERIOD
from tests.building import make_feed_df
from tests.comparing import assert_same_rows


def test_default_period_has_86_days_and_12_weeks():
    assert DEFAULT_PERIOD.days == 86
    assert DEFAULT_PERIOD.mondays == [
        date(2025, 8, 25) + timedelta(weeks=n) for n in range(12)
    ]


@pytest.mark.parametrize(
    ("period", "weeks"),
    [
        (DEFAULT_PERIOD, range(35, 47)),
        (ReportingPeriod(date(2025, 12, 3), date(2026, 1, 7), 51, 2), [51, 52, 1, 2]),
        (ReportingPeriod(date(2025, 1, 1), date(2026, 6, 1), 1, 3), [1, 2, 3]),
        (ReportingPeriod(date(2025, 3, 5), date(2025, 3, 5)), range(1, 54)),
        (ReportingPeriod(date(2025, 3, 5), date(2025, 3, 9), 40, 41), []),
    ],
)
def test_in_weeks_filters_by_date_range_and_iso_week(spark, period, weeks):
    days = [date(2024, 12, 1) + timedelta(n) for n in range(600)]
    sales = make_feed_df(
        spark, SALES, "fecha_cierre", [(day,) for day in [*days, None]]
    )
    days_in_range = [day for day in days if period.first_day <= day <= period.last_day]
    assert_same_rows(
        sales.where(period.in_weeks("fecha_cierre")).select("fecha_cierre"),
        [(day,) for day in days_in_range if day.isocalendar().week in weeks],
    )


def test_rejects_invalid_periods():
    with pytest.raises(ValueError, match="starts on"):
        ReportingPeriod(date(2025, 2, 1), date(2025, 1, 1))
    with pytest.raises(ValueError, match="ISO weeks"):
        ReportingPeriod(date(2025, 1, 1), date(2025, 2, 1), 0, 54)


def test_cli_rejects_invalid_period_before_running_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["marts", "--warehouse", "unused", "--days", "2025-02-01", "2025-01-01"]
        )
    assert "starts on 2025-02-01" in capsys.readouterr().err
