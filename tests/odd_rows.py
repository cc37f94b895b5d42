"""Synthetic edge-case rows that the tests append to the stored tables.

Each field is sampled from a small set, so ties, conflicts and exact boundary values are common.
"""

import csv
import io
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeworks.schema import SOURCE_NAMES
from tests.builders import HEADER, at, payload, raw_row

STATION_CODES = [
    *("", "0", "000", "7", "07", "007", "Ñ1", "a", "B", " 7"),
    *(f"9{i}" for i in range(12)),
    None,
]
POSITIONS = [
    *[("4.5", "-74.25")] * 3,
    ("4.50001", "-74.25"),
    ("4.75", "-74.25"),
    ("4.25", "-74.25"),
    ("89.9", "10"),
    ("90", "-170"),
    ("-16.5", "179.95"),
    ("-16.5", "-180"),
    ("0", "0.1"),
]
BAD_POSITIONS = [
    ("0", "-0.0"),
    ("91", "0"),
    ("NaN", "1"),
    ("4,5", "-74"),
    (None, "-74"),
]
SENSORS = [
    *[("01", "PRECIPITACIÓN", "mm")] * 3,
    ("1", "SAT - PRECIPITACION", "mm"),
    ("01", " precipitación\t", "mm"),
    ("02", "TEMPERATURA EN GARITA", "°C"),
    ("02", "TEMPERATURA EN GARITA", "°F"),
    ("03", "HUMEDAD EN GARITA", "%"),
    ("04", "NIVEL DEL CAUCE", "cm"),
    ("04", None, None),
    (None, "PRECIPITACIÓN", "mm"),
]
VALUES = [
    "0",
    "-0.0",
    "0.1",
    "0.7",
    "1",
    "1",
    " 1.0 ",
    "1,5",
    "2e1",
    "20",
    "47",
    "-999",
    "1e7",
]
BAD_VALUES = [None, "", "NaN", "sin dato", "a,b"]
BAD_TIMES = [None, "", "2026 Feb 30 01:00:00 AM", "2026 Ene 01 01:00:00 AM"]
LABELS = [
    None,
    "",
    "SUR",
    "Sur",
    "SUR ",
    "SÚR",
    'EL "ALTO", KM 7',
    "C:\\",
    "😀",
    "\uffee",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b"[]",
    b"{}",
    b"[{}]",
    b"{'a': 1}",
    b"{} {}",
]
EPOCH = datetime(1970, 1, 1)


def _random_time(rng: random.Random) -> datetime:
    if rng.random() < 0.03:
        return EPOCH + timedelta(minutes=30 * rng.randint(-8, 2))
    return at(
        rng.randint(-40, 40), rng.choice([0, 0, 0, 30]), rng.choice([0, 0, 0, 0, 1])
    )


def _random_row(rng: random.Random, observed_at: datetime) -> dict:
    station_index = 3 if rng.random() < 1 / 3 else rng.randrange(len(STATION_CODES))
    position = POSITIONS[station_index % len(POSITIONS)]
    latitude, longitude = rng.choice(BAD_POSITIONS) if rng.random() < 0.1 else position
    sensor_code, sensor, unit = rng.choice(SENSORS)
    return raw_row(
        rng.choice(BAD_TIMES) if rng.random() < 0.03 else observed_at,
        rng.choice(BAD_VALUES if rng.random() < 0.05 else VALUES),
        station_code=STATION_CODES[station_index],
        sensor_code=sensor_code,
        station_name=rng.choice(LABELS[station_index % 8 :][:3]),
        department=rng.choice(LABELS[:5]),
        municipality=rng.choice(LABELS),
        latitude=latitude,
        longitude=longitude,
        sensor=sensor,
        unit=unit,
        entity=rng.choice(["RED", "RED", "OTRA", None]),
    )


def _random_messages(rng: random.Random) -> list[dict]:
    messages = [(at(), body) for body in MALFORMED_PAYLOADS]
    for _ in range(600):
        observed_at = _random_time(rng)
        row = _random_row(rng, observed_at) | {
            "observed_value": rng.choice([0, 0.1, 1, 19.9, 30, -1, "2"])
        }
        body = payload(**row)
        for _ in range(rng.choice([1, 1, 2])):
            delay = timedelta(minutes=rng.choice([-11, -10, 0, 0, 0, 10, 70, 1500]))
            received_at = max(observed_at, at(-50)) + delay
            messages.append(
                (received_at, rng.choice([body] * 20 + [body[:-9], body + b"x"]))
            )
    return [
        {
            "topic_partition": 99,
            "topic_offset": offset,
            "received_at": received_at,
            "payload": body,
        }
        for offset, (received_at, body) in enumerate(messages)
    ]


def _make_export_lines(observations: list[dict]) -> list[dict]:
    def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        return buffer.getvalue()

    reordered_header = ["Nota, libre", *reversed(SOURCE_NAMES.values())]
    lines_by_file = {
        901: [
            "",
            "  ",
            HEADER,
            *(format_csv_line(row.values()) for row in observations[:150]),
            HEADER,
            ",",
            "7",
        ],
        902: [
            format_csv_line(reordered_header, csv.QUOTE_ALL),
            *(
                format_csv_line(["x", *reversed(row.values()), "y"], csv.QUOTE_ALL)
                for row in observations[100:250]
            ),
        ],
        903: [
            "a,b,c,d,e,f,g",
            "2147483647,2147483648,9223372036854775808,NaN,00,,1",
            '-2147483648, +7 ,1,-Infinity,0,,"1,5"',
        ],
        904: [""],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_tables_with_edge_cases(
    source_dir: Path, target_dir: Path, seed: int = 7
) -> None:
    rng = random.Random(seed)
    observations = [_random_row(rng, _random_time(rng)) for _ in range(2500)]
    revisions = [
        row
        | {
            "observed_value": rng.choice(VALUES + BAD_VALUES),
            "revision_id": -revision_number,
            "revised_at": at(24 * rng.randint(3, 4)),
        }
        for revision_number, row in enumerate(
            rng.choices(observations[:80], k=200), start=1
        )
    ]
    extra_rows_by_table = {
        "observations": observations[20:] + observations[20:200],
        "observation_revisions": revisions,
        "export_lines": _make_export_lines(observations),
        "topic_messages": _random_messages(rng),
        "logger_messages": _random_messages(rng),
    }
    for name, extra_rows in extra_rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        extended_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(extra_rows, source_table.schema)]
        )
        pq.write_table(extended_table, target_dir / f"{name}.parquet")
    shutil.copyfile(
        source_dir / "sensor_specs.parquet", target_dir / "sensor_specs.parquet"
    )
