"""Test data builders. All rows and download payloads, including the corrupt ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "grid_zones",
    "weather_stations",
    "demand_series",
    "demand_history",
    "weather_history",
    "demand_forecasts",
    "demand_files",
    "weather_files",
    "forecast_documents",
    "weather_responses",
    "archived_weather_responses",
)
ERROR_PAGE = "<html>\n<body><h1>Busy</h1></body>\n</html>\n"
MORNING_TS = dt.datetime(2025, 7, 15, 9)


def write_tables(
    output_dir: Path,
    source_dir: str,
    rows_by_table: Mapping[str, list[dict]],
    keep_given: bool,
) -> str:
    for name in TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = pa.Table.from_pylist(rows_by_table.get(name, []), source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, table]) if keep_given else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def date_range(start_date: str, n_days: int) -> list[dt.date]:
    return [
        dt.date.fromisoformat(start_date) + dt.timedelta(days=i) for i in range(n_days)
    ]


def at(day: dt.date, hours: float) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)


def make_demand_row(
    series_id, day, hour, demand, market_demand=None, loaded_at=MORNING_TS, zone_id=1
) -> dict:
    return {
        "series_id": series_id,
        "zone_id": zone_id,
        "delivery_date": day,
        "hour_ending": hour,
        "market_demand": market_demand,
        "demand": demand,
        "loaded_at": loaded_at,
    }


def make_demand_csv(lines: Iterable[str], newline: str = "\n") -> str:
    preamble = [
        "\\\\Load,,,",
        "\\\\Made up,,,",
        "\\\\Year,,,",
        "Date,Hour,Market Demand,Area Demand",
    ]
    return newline.join([*preamble, *lines, ""])


def format_quoted_csv_line(*fields: object) -> str:
    return ",".join('"' + str(field).replace('"', '""') + '"' for field in fields)


def make_weather_csv_line(
    ts: str, temperature="", humidity="", pressure="", conditions="NA"
) -> str:
    measurements = [temperature, "", humidity, "", "", "", pressure, "", ""]
    return format_quoted_csv_line(
        ts,
        "y",
        "m",
        "d",
        "t",
        *(field for value in measurements for field in (value, "")),
        conditions,
    )


def make_weather_csv(
    lines: Iterable[str], preamble: Iterable[str] = (), newline: str = "\n"
) -> str:
    return "\N{BYTE ORDER MARK}" + newline.join(
        [*preamble, "", format_quoted_csv_line("Date/Time", "Year"), *lines, ""]
    )


def make_forecast_xml_block(
    day: object, hourly_demand: Iterable[tuple[object, object]], area: str = "Total"
) -> str:
    entries = "".join(
        f"<Demand><DeliveryHour>{h}</DeliveryHour><EnergyMW>{mw}</EnergyMW></Demand>"
        for h, mw in hourly_demand
    )
    demand = f"<ZonalDemand><{area}>{entries}</{area}></ZonalDemand>"
    return f"<ZonalDemands><DeliveryDate>{day}</DeliveryDate>{demand}</ZonalDemands>\n"


def make_forecast_xml(blocks: Iterable[str]) -> str:
    return f'<?xml version="1.0"?>\n<Document><DocHeader/><DocBody>{"".join(blocks)}</DocBody></Document>\n'


def make_weather_sample(
    ts: dt.datetime, temp=20.0, humidity=50, pressure=1000.0
) -> dict:
    epoch_seconds = int(ts.replace(tzinfo=dt.UTC).timestamp())
    return {
        "dt": epoch_seconds,
        "main": {"temp": temp, "humidity": humidity, "pressure": pressure},
    }


def generate_dirty_tables() -> dict[str, list[dict]]:
    """Generate dirty rows, keyed by table name. Values are low-cardinality so that every tie-breaker is exercised."""
    rng = random.Random(7)
    # Cover a year boundary, the start of daylight saving time, and the as-of date.
    days = [
        *date_range("2024-12-24", 16),
        *date_range("2025-03-08", 3),
        *date_range("2025-07-06", 11),
    ]
    return {
        "weather_stations": [
            {
                "station_id": 1,
                "station_name": 'ÉTANG, "OLD"',
                "utc_offset_hours": -5,
                "latitude": 45.0,
            },
            {"station_id": 2, "station_name": "SILENT", "utc_offset_hours": 9},
        ],
        "demand_series": [
            {"series_id": series_id, "zone_id": 1, "station_id": station_id}
            for series_id, station_id in {
                1: 1,
                2: 1,
                3: 3,
                4: None,
                6: 2,
                7: 1,
                8: 3,
                9: 1,
            }.items()
        ],
        "demand_history": _generate_dirty_demand(rng, days),
        "weather_history": _generate_dirty_weather(rng, days),
        "demand_forecasts": _generate_dirty_forecasts(rng, days),
        "demand_files": _generate_dirty_demand_files(rng, days),
        "weather_files": _generate_dirty_weather_files(rng, days),
        "forecast_documents": _generate_dirty_documents(rng, days),
        "weather_responses": _generate_dirty_responses(rng, days),
        "archived_weather_responses": _generate_dirty_responses(rng, days),
    }


def _generate_dirty_demand(rng: random.Random, days: list[dt.date]) -> list[dict]:
    rows = [
        make_demand_row(
            series_id,
            None if rng.random() < 0.02 else day,
            rng.choice([None, 0, 25]) if rng.random() < 0.04 else hour,
            rng.choice(
                [None, -1.0, 0.0, 1.0, 2.0, float(rng.randrange(3 * series_id))]
            ),
            rng.choice([None, 4.0, 5.0]),
            at(day, rng.choice([33, 33, 48, 105, 106, 900])),
            zone_id=rng.choice([1, 1, 1, 999]),
        )
        for series_id in (1, 2, 3, 4, 5)
        for day in rng.sample(days, 24)
        for hour in range(1, 25)
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    null_demand_row = make_demand_row(7, days[0], 3, None)
    single_hour_row = make_demand_row(8, days[7], 24, 5.0, 6.0)
    negative_demand_rows = [make_demand_row(9, days[1], hour, -2.0) for hour in (1, 2)]
    null_date_row = make_demand_row(10, None, None, 1.0)
    return [
        *rows,
        *rng.sample(rows, 200),
        null_demand_row,
        single_hour_row,
        *negative_demand_rows,
        null_date_row,
    ]


def _generate_dirty_weather(rng: random.Random, days: list[dt.date]) -> list[dict]:
    rows = [
        {
            "station_id": station_id,
            "ts": (
                None
                if rng.random() < 0.02
                else at(day, hour + rng.choice([0, 0, 0, 0, 0.5, 1e-9]))
            ),
            "temperature": rng.choice(
                [None, -0.1, -2.0, float(rng.randrange(day.day + 1))]
            ),
            "dew_point": rng.choice([None, 1.5]),
            "humidity": rng.choice([None, 40.0, 104.0]),
            "pressure": rng.choice([None, 99.5, 100.25]) if station_id == 1 else None,
            "conditions": rng.choice([None, "", " Fog "]),
            "loaded_at": at(day, rng.choice([33, 33, 105, 178])),
        }
        for station_id in (1, 3)
        for day in rng.sample(days, 26)
        for hour in range(24)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return rows + rng.sample(rows, 100)


def _generate_dirty_forecasts(rng: random.Random, days: list[dt.date]) -> list[dict]:
    rows = [
        {
            "series_id": series_id,
            "issue_date": issue_date,
            "line_no": line_no,
            "delivery_date": (
                None
                if rng.random() < 0.03
                else issue_date + dt.timedelta(days=rng.randrange(-1, 6))
            ),
            "hour_ending": rng.choice([None, *range(1, 26)]),
            "demand": rng.choice([None, 0.0, float(rng.randrange(4 * series_id))]),
        }
        for series_id in (1, 3, 6)
        for issue_date in days[::3]
        for line_no in range(1, 120)
    ]
    return rows + rng.sample(rows, 100)


def _maybe_corrupt(rng: random.Random, body: str) -> str:
    return rng.choice(
        [body] * 7
        + [body[: -rng.randrange(3, 40)].rstrip("\r")] * 2
        + [rng.choice(["", ERROR_PAGE])]
    )


def _generate_dirty_demand_files(rng: random.Random, days: list[dt.date]) -> list[dict]:
    def generate_line() -> str:
        day = rng.choice([*days, "2025-02-30", "2025-7-6"])
        hour = rng.choice([*range(26), " 07 ", ""])
        values = (
            rng.choice(["", "n/a", "2", " 5 ", "-1", "4.5", "1e3"])
            for _ in range(rng.choice([0, 2, 2, 2, 3]))
        )
        return rng.choice([",".join([str(day), str(hour), *values])] * 20 + ["", "  "])

    return [
        {
            "file_id": file_id,
            "series_id": rng.choice([1, 2, 11]),
            "report_year": rng.choice([2022, 2024, 2025, 2025]),
            "file_name": rng.choice(
                ["demand.csv", "demand (1).csv.tmp", "_demand/é.gz"]
            ),
            "fetched_at": rng.choice([MORNING_TS, MORNING_TS - dt.timedelta(days=2)]),
            "body": _maybe_corrupt(
                rng,
                make_demand_csv(
                    [generate_line() for _ in range(200)], rng.choice(["\n", "\r\n"])
                ),
            ),
        }
        for file_id in range(1, 21)
    ]


def _generate_dirty_weather_files(
    rng: random.Random, days: list[dt.date]
) -> list[dict]:
    def generate_line() -> str:
        ts = f"{rng.choice(days)} {rng.randrange(25):02d}:00"
        values = (rng.choice(["", "NA", "###", "-3.5", "7"]) for _ in range(3))
        full_line = make_weather_csv_line(
            ts, *values, conditions=rng.choice(["NA", "Rain,Fog", ' "Brume" sèche '])
        )
        return rng.choice(
            [full_line] * 8 + [format_quoted_csv_line(ts, "y", "m", "d", "t"), ""]
        )

    def generate_preamble() -> list[str]:
        name = rng.choice(['ÉTANG, "OLD"', "étang", ""])
        latitude = rng.choice(["45.00", "45.004", "45.01", "n/a"])
        return [
            format_quoted_csv_line("Station Name", name),
            format_quoted_csv_line("Latitude", latitude),
            format_quoted_csv_line("Latitude", 1),
        ]

    return [
        {
            "file_id": file_id,
            "station_id": rng.choice([1, 1, 3]),
            "report_month": rng.choice(
                [dt.date(2022, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 7, 9)]
            ),
            "file_name": "hourly.csv",
            "fetched_at": rng.choice([MORNING_TS, MORNING_TS - dt.timedelta(days=2)]),
            "body": _maybe_corrupt(
                rng,
                make_weather_csv(
                    [generate_line() for _ in range(150)],
                    generate_preamble(),
                    rng.choice(["\n", "\r\n"]),
                ),
            ),
        }
        for file_id in range(1, 21)
    ]


def _generate_dirty_documents(rng: random.Random, days: list[dt.date]) -> list[dict]:
    def generate_block(issue_date: dt.date) -> str:
        day = rng.choice([*date_range(str(issue_date), 7), "2025-02-30"])
        hourly_demand = [
            (rng.randrange(26), rng.choice([*range(-1, 6), "", "n/a", "2.5", "\n3 "]))
            for _ in range(8)
        ]
        return make_forecast_xml_block(day, hourly_demand)

    return [
        {
            "document_id": document_id,
            "series_id": rng.choice([1, 2, 3, 4, 5]),
            "issue_date": issue_date,
            "fetched_at": at(rng.choice(days[-4:]), rng.choice([9, 9.5, 15])),
            "body": _maybe_corrupt(
                rng,
                make_forecast_xml(
                    generate_block(issue_date) for _ in range(rng.choice([0, 9, 9, 37]))
                ),
            ),
        }
        for document_id, issue_date in enumerate(
            rng.choices([days[6], *days[-4:]], k=30), start=1
        )
    ]


def _generate_dirty_responses(rng: random.Random, days: list[dt.date]) -> list[dict]:
    def generate_sample(day: dt.date, index: int) -> dict:
        ts = at(day, 3 * index + rng.choice([0] * 12 + [-3, 0.25, 6]))
        sample = make_weather_sample(
            ts,
            *(
                rng.choice([None, "n/a", "12", 7, 990.5, rng.random()])
                for _ in range(3)
            ),
        )
        return rng.choice(
            [sample] * 12
            + [{"dt": sample["dt"]}, {"main": sample["main"]}, {**sample, "dt": -5}]
        )

    return [
        {
            "response_id": response_id,
            "station_id": rng.choice([1, 1, 2, 3]),
            "kind": rng.choice(
                ["forecast", "forecast", "forecast", "history", "Forecast"]
            ),
            "fetched_at": at(day, rng.choice([9, 9.25])),
            "body": _maybe_corrupt(
                rng,
                json.dumps(
                    {
                        "list": [
                            generate_sample(day, i)
                            for i in range(rng.choice([0, 3, 42, 42]))
                        ]
                    }
                ),
            ),
        }
        for response_id, day in enumerate(rng.choices(days[-7:], k=40), start=1)
    ]
