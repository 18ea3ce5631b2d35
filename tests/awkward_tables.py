"""Small versions of the programme's input tables that cover every permitted edge case.

All values, including the malformed text, are synthetic test data.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BANDS = ("rrs412", "rrs443", "rrs490", "rrs555")
DAYS = [datetime(2024, 12, 20) + timedelta(days=day) for day in range(44)]

# Binary fractions make midpoints exact ties. The latitudes include a large gap and a densely spaced range.
FINE_LATS = (
    [37.75 + step / 32 for step in range(18)]
    + [38.3 + step / 512 for step in range(3)]
    + [52.0, 52.03125]
)
FINE_LONS = [-0.25 + step * 3 / 128 for step in range(21)]
COARSE_LATS = [37.625 + step * 3 / 32 for step in range(9)]
COARSE_LONS = [-0.375 + step * 3 / 32 for step in range(9)]

EDGE_CASE_POSITIONS = [
    *(
        None,
        "",
        "\u2003 ",
        "999",
        "1e999",
        "NaN",
        "Infinity",
        "38,1",
        "38°N",
        "-38°01'",
        "38d",
        "0x26",
        "٣٨",
    ),
    *("\u00a038.0\t", "+3.8e1", "38.", ".125", "38°1", "38º01′30″N", "38Â°01’30’’S"),
    *("0°5''W", "0° 5' 3.5\" w", "38°0'\nnote"),
]
EDGE_CASE_TIMES = [
    *(
        None,
        " ",
        "2025-02-30",
        "14/01/2025",
        "2025-01-05T24:00",
        "2025-01-05t10:00",
        "2025-01-05 10:00Z",
        "2025-1-5",
    ),
    *(
        "2025-01-05 10",
        "2025-01-05 10:00:60",
        "2025-01-05 11:59:59.999999",
        "2025-01-05 10:00:00.1234567",
    ),
    *(
        "\u00a02025-01-05 ",
        "2024-03-10 02:30",
        "2024-02-29",
        "1500-01-01",
        "9999-12-31 23:59",
    ),
]
EDGE_CASE_REMARKS = [
    None,
    "",
    " padded ",
    '"quote", comma',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "\ufeffµ✓",
    "x" * 50_000,
]
# Missing-value representations for a requested latitude, longitude and time, respectively.
MISSING_COORDINATES = ([None, math.nan], [math.nan], [None])


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all nine tables as Parquet files."""
    rng = random.Random(seed)
    timestamp = pa.timestamp("us")
    float64 = pa.float64()
    int64 = pa.int64()
    string = pa.string()
    cell_fields = {"time": timestamp, "latitude": float64, "longitude": float64}

    def write_table(
        name: str,
        fields: dict[str, pa.DataType],
        rows: list[tuple],
        variables: Sequence[str] = (),
    ) -> None:
        schema = pa.schema(fields | dict.fromkeys(variables, pa.float32()))
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def generate_grid(num_variables: int, *axes: Sequence) -> list[tuple]:
        return [
            (*key, *_generate_values(rng, num_variables))
            for key in itertools.product(*axes)
            if rng.random() < 0.9
        ]

    write_table(
        "reflectance",
        cell_fields,
        generate_grid(4, DAYS[:3] + DAYS[4:], FINE_LATS, FINE_LONS),
        BANDS,
    )
    deep_only_rows = [(DAYS[0], 5.0, 39.5, 0.0, 1.0, 1.0, 1.0)]
    nutrient_rows = (
        generate_grid(3, DAYS, [0.5, 1.5, 5.0], COARSE_LATS, COARSE_LONS)
        + deep_only_rows
    )
    write_table(
        "nutrients",
        {"time": timestamp, "depth": float64} | cell_fields,
        nutrient_rows,
        ("nh4", "no3", "po4"),
    )
    noon_times = [day + timedelta(hours=12) for day in DAYS]
    shifted_lats = [lat + 1 / 64 for lat in COARSE_LATS] + [37.66]
    model_fields = dict(
        zip(("time_counter", "nav_lat", "nav_lon"), cell_fields.values())
    )
    write_table(
        "physics",
        model_fields,
        generate_grid(4, noon_times, shifted_lats, COARSE_LONS),
        ("thetao", "so", "uo", "vo"),
    )
    six_hourly = [DAYS[0] + timedelta(hours=6 * step) for step in range(170)]
    write_table(
        "winds",
        cell_fields,
        generate_grid(
            2, six_hourly, [37.8, 37.85, 38.0, 38.05, 38.2], [-0.125, 0.0625]
        ),
        ("u10", "v10"),
    )

    new_days = [DAYS[3], DAYS[-1] + timedelta(days=1)]
    delivery_rows = [
        (delivery_id, DAYS[-1], *row)
        for delivery_id in (-1, 0, 3, 4, 8, 9)
        for row in generate_grid(
            4,
            rng.sample(DAYS[10:13] + new_days, 2),
            [*FINE_LATS[4:10], 37.5],
            FINE_LONS[5:14],
        )
    ]
    delivery_fields = {"delivery_id": int64, "published_at": timestamp} | cell_fields
    write_table(
        "reflectance_updates",
        delivery_fields,
        delivery_rows + delivery_rows[:40],
        BANDS,
    )

    window_fields = {
        "id": int64,
        "station_id": int64,
        "time": timestamp,
        "lat": float64,
        "lon": float64,
    }
    write_table(
        "colour_windows",
        window_fields,
        _generate_windows(rng, range(36), 3, 1 / 64, 5),
        ("chl", "kd490", "bbp"),
    )
    write_table(
        "model_windows",
        window_fields,
        _generate_windows(rng, range(4, 40), 2, 1 / 32, 3),
        ("si", "co2_flux"),
    )

    sheet_fields = dict.fromkeys(("line_id", "sample_id", "station_id"), int64)
    sheet_fields |= dict.fromkeys(
        ("latitude", "longitude", "sampled_at", "size_fraction"), string
    )
    sheet_fields |= dict.fromkeys(
        ("cell_count", "rel_abundance", "tem", "sal"), float64
    )
    write_table(
        "observations",
        sheet_fields | {"remarks": string, "received_at": timestamp},
        _generate_sheet_lines(rng),
    )

    request_rows = [
        (file_name, line_no, *_generate_point_with_nulls(rng), None)
        for file_name, num_lines in (
            ("r_800.csv", 40),
            ("r_1000.csv", 9),
            ("R.csv", 3),
            ("～.csv", 2),
            ("\U0001f30a.csv", 2),
        )
        for line_no in range(num_lines)
    ]
    point_fields = {
        "request_file": string,
        "line_no": int64,
        "lat": float64,
        "lon": float64,
        "time": timestamp,
    }
    write_table(
        "prediction_points", point_fields | {"cell_count": float64}, request_rows
    )


def _generate_values(
    rng: random.Random, count: int, missing_rate: float = 0.3
) -> list[float | None]:
    if rng.random() < missing_rate:
        return [rng.choice([None, math.nan]) for _ in range(count)]
    edge_values = [None, math.nan, 0.0, -0.0, -1.0, -2.5, 0.25]
    return [rng.choice(edge_values + [rng.uniform(0, 4)] * 20) for _ in range(count)]


def _generate_point_with_nulls(rng: random.Random) -> list:
    return [
        rng.choice([value] * 12 + missing)
        for value, missing in zip(_generate_point(rng), MISSING_COORDINATES)
    ]


def _generate_point(rng: random.Random) -> tuple[float, float, datetime]:
    """Generate a point on a cell centre or midway between two. About a third of the points share one station."""
    time = DAYS[0] + timedelta(hours=6 * rng.randrange(-10, 186))
    if rng.random() < 1 / 3:
        return 38.0, 0.0, time
    return (
        37.625 + rng.randrange(54) / 64,
        -0.25 + rng.randrange(-10, 52) * 3 / 256,
        time,
    )


def _generate_sheet_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for line_id in range(330):
        lat, lon, time = map(str, _generate_point(rng))
        case_index = line_id - 60
        lat = (
            EDGE_CASE_POSITIONS[case_index]
            if 0 <= case_index < len(EDGE_CASE_POSITIONS)
            else lat
        )
        time = (
            EDGE_CASE_TIMES[case_index - 20]
            if 0 <= case_index - 20 < len(EDGE_CASE_TIMES)
            else time
        )
        sample_id = (
            line_id
            if line_id < 200
            else rng.choice([None, rng.randrange(200), 150, 150, 150])
        )
        lines.append(
            (
                *(line_id, sample_id, rng.choice([None, 1, 1, 2, 3]), lat, lon, time),
                rng.choice(
                    ["0.8-5 µm", "0.8-5 µm", "25-180 µm", "0.8-5 μm", "0.8-5 µm ", None]
                ),
                rng.choice(
                    [None, math.nan, 0.0, 0.0, -999.0, 40.0]
                    + [rng.lognormvariate(8, 2)] * 14
                ),
                rng.choice([None, math.nan, 0.0] + [rng.random() / 50] * 12),
                *_generate_values(rng, 2),
                rng.choice(EDGE_CASE_REMARKS),
                rng.choice(
                    [
                        datetime(2024, 3, 10, 2, 30, 0, 1),
                        datetime(2025, 1, 20),
                        datetime(2025, 6, 1),
                    ]
                ),
            )
        )
    return lines + rng.sample(lines, 30)


def _generate_windows(
    rng: random.Random, ids: range, num_channels: int, spacing: float, max_size: int
) -> list[tuple]:
    """Generate windows of varied shapes with missing days and rows, including all-missing and near-polar ones."""
    rows = []
    for sample_id in ids:
        min_lat, start = (38.0, 80.0, -75.0)[sample_id % 3], datetime(
            2023, 12, 20
        ) + timedelta(days=17 * sample_id)
        axis_sizes = [1, max_size - 1, max_size, max_size]
        lats, lons = (
            [origin + spacing * i for i in range(rng.choice(axis_sizes))]
            for origin in (min_lat, 0)
        )
        times = [
            start + timedelta(days=day)
            for day in rng.sample(range(24), rng.choice([1, 4, 9, 20, 21, 21]))
        ]
        keep_rate = rng.choice([1.0, 1.0, 0.8, 0.1])
        cloud_rate = rng.choice([0.1, 0.1, 0.3, 0.6, 1.0])
        for lat, lon in itertools.product(lats, lons):
            missing_rate = rng.choice([cloud_rate] * 6 + [0.97, 1.0])
            for time in times:
                if rng.random() < keep_rate:
                    station_id = rng.choice([sample_id % 4] * 30 + [None])
                    rows.append(
                        (
                            sample_id,
                            station_id,
                            time,
                            lat,
                            lon,
                            *_generate_values(rng, num_channels, missing_rate),
                        )
                    )
    return rows
