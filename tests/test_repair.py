"""Test handling of malformed timestamps and values. The corrupted inputs are synthetic."""

from gaugeworks.operators.quality import audit_decimal_commas
from gaugeworks.operators.repair import repair_rejected_rows
from tests.builders import at, raw_row, make_raw_df, rows

REPAIRABLE_TIMESTAMPS = {
    " 2026 Jan 01 01:00:00 PM ": (at(13), "padding"),
    "2025 DIC 31 11:00:00 PM": (at(-1), "spanish_month"),
    "2026 Ene 1 2:00:00 AM": (at(2), "single_digits"),
    "2026-01-01T15:30:00": (at(15, 30), "iso"),
}
UNREPAIRABLE_TIMESTAMPS = [
    None,
    "pendiente",
    "2026 Jan 01 15:00:00 PM",
    "2026 Feb 30 1:00:00 AM",
]


def test_repairs_only_unambiguous_timestamps(spark):
    raw = [
        *map(raw_row, [*REPAIRABLE_TIMESTAMPS, *UNREPAIRABLE_TIMESTAMPS, at()]),
        raw_row("2026-01-01T01:00:00", "NaN"),
    ]
    repaired_df = repair_rejected_rows(make_raw_df(spark, raw * 2))
    assert rows(repaired_df, "written", "observed_at", "repair") == [
        (raw_timestamp, *expected)
        for raw_timestamp, expected in REPAIRABLE_TIMESTAMPS.items()
    ]


def test_classifies_repaired_readings_against_valid_readings_at_same_timestamp(spark):
    existing = [
        raw_row(at(1), "5.0"),
        raw_row(at(2), "5"),
        raw_row(at(2), "6"),
        raw_row(at(3), "N/D"),
    ]
    malformed = [raw_row(f"2026-01-01T0{hour}:00:00", "5") for hour in (1, 2, 3)]
    repaired_df = repair_rejected_rows(make_raw_df(spark, existing + malformed))
    assert rows(repaired_df, "observed_at", "status") == [
        (at(1), "known"),
        (at(2), "conflict"),
        (at(3), "new"),
    ]


def test_decimal_comma_audit_ignores_possible_thousands_separators(spark):
    values = ["1,5", " -2,25 ", "0,125", "1,011", "1,011.25", "1.5", "a,b"]
    raw = [raw_row(value=value, entity=value.strip()) for value in values] + [
        raw_row(None, "1,5")
    ]
    audit_df = audit_decimal_commas(make_raw_df(spark, raw))
    assert rows(audit_df, "entity", "avg_as_read", "avg_as_meant") == [
        ("-2,25", -225, -2.25),
        ("0,125", 125, 0.125),
        ("1,5", 15, 1.5),
    ]
