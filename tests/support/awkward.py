"""Small edge-case input tables with frequent invalid values, ties and one heavily skewed site id.

All names, addresses and malformed documents are synthetic.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from pumpledger.schemas import FUELS, PRICE_COLUMNS
from tests.support.rows import day, day_name, make_feed_document, instant

LAST_DAY = 50
PLACEHOLDER_SITE_ID = "000000000000"
RETAILERS = ("Acme", "acme", "Blue & Gold [100%]", "_Under", "Żółw ⛽")
SITES = (*(f"s{number}" for number in range(14)), "S1", " s1", "", "😀", "￮", None)
BAD_PRICES = (
    "0",
    "0.0",
    "139.90",
    " 139.9 ",
    "1.399",
    "1.399E2",
    "999.9",
    "-1",
    "139.9005",
    "1e9",
    "139,9",
    "",
    None,
)
POSTCODES = (
    "AB1 2CD",
    "ab12cd",
    " AB1 2CD ",
    "AB1 9ZZ",
    "C3 4EF",
    "9X 1AA",
    "é1 2ßß",
    "AB1",
    "",
    None,
)
POSITIONS = (
    *((f"{51.5 + step * 0.011:.3f}", "-0.1") for step in range(8)),
    *(("0", longitude) for longitude in ("179.999", "-179.999", "-0.0")),
    ("89.999", "10"),
    ("89.999", "-170"),
    ("4.2E-4", " 1 "),
    ("91", "0"),
    ("north", None),
)
BAD_BODIES = (
    "",
    " \n",
    "<html><body>Access denied</body></html>",
    '{"stations": [{"site_id": "s1"',
    '{"stations": [{}]} {}',
    '[{"site_id": "s1"}]',
    '{"sites": []}',
    '{"Stations": null, "stations": [{}]}',
    '{"stations": {"site_id": "s1"}}',
    '{"stations": "[{}]"}',
    '{"STATIONS": [ ]}',
)


def tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    return {
        "retailers": [
            (name, "https://feeds.example/", name != "acme")
            for name in (*RETAILERS, "Silent")
        ],
        "feed_responses": _generate_responses(rng),
        "feed_files": _files(rng),
        "feed_pushes": generate_pushes(rng),
        "raw_prices": generate_raw_rows(rng),
        "stored_stations": _generate_stored_stations(rng),
        "stored_periods": _generate_stored_periods(rng),
    }


def _default_or_random(
    rng: Random, default: object, alternatives: tuple, probability: float = 0.08
) -> object:
    return rng.choice(alternatives) if rng.random() < probability else default


def generate_raw_rows(rng: Random) -> list[dict]:
    """Generate raw rows for stations with varying price change rates. A third of the stations share the placeholder id."""
    rows = []
    for index, site_id in enumerate((*SITES, *[PLACEHOLDER_SITE_ID] * 10)):
        prices = {name: 139.9 for name in PRICE_COLUMNS.values() if rng.random() < 0.8}
        change_rate, error_rate = rng.choice((0, 0.1, 0.5)), rng.choice((0, 0.02, 0.2))
        for day_number in range(
            rng.choice((1, 1, 12)), rng.choice((LAST_DAY, LAST_DAY, 49, 30)) + 1
        ):
            if rng.random() < change_rate:
                prices = {
                    name: price + rng.choice((-2, 0, 2))
                    for name, price in prices.items()
                }
            for _ in range(_default_or_random(rng, 1, (0, 0, 2, 3), 0.4)):
                latitude, longitude = _default_or_random(
                    rng, POSITIONS[index % len(POSITIONS)], POSITIONS, 0.004
                )
                edge_case_times = (
                    instant(day_number, 0),
                    instant(day_number, 23.99),
                    instant(LAST_DAY),
                    instant(day_number + 3),
                    None,
                )
                address_fields = {
                    "address": f"{index} High St.",
                    "postcode": POSTCODES[index % len(POSTCODES)],
                }
                price_fields = {
                    name: _default_or_random(
                        rng, f"{prices[name]:.1f}", BAD_PRICES, error_rate
                    )
                    for name in prices
                }
                rows.append(
                    {
                        "brand": _default_or_random(
                            rng, RETAILERS[index % len(RETAILERS)], RETAILERS, 0.02
                        ),
                        "site_id": site_id,
                        "station_name": _default_or_random(
                            rng, "Forecourt", ('The "Old"\nGarage', "", None)
                        ),
                        "latitude": latitude,
                        "longitude": longitude,
                        "extracted_date": _default_or_random(
                            rng,
                            day_name(day_number),
                            ("2024_02_30", "None", "2025_1_1"),
                            0.01,
                        ),
                        "processed_at": _default_or_random(
                            rng, instant(day_number), edge_case_times
                        ),
                        **(
                            address_fields
                            | dict.fromkeys(PRICE_COLUMNS.values(), "0")
                            | price_fields
                        ),
                    }
                )
    return rows


def _generate_feed_body(rng: Random, last_updated: str) -> str:
    def generate_entry() -> object:
        fuels = rng.sample((*FUELS, "e10", "LPG"), rng.randint(0, 5))
        prices = {
            fuel: _default_or_random(
                rng, rng.choice((134.9, 139.9, 141)), (*BAD_PRICES, 0, 0.0)
            )
            for fuel in fuels
        }
        station = {
            "site_id": _default_or_random(
                rng,
                rng.choice((*SITES[:6], *[PLACEHOLDER_SITE_ID] * 3)),
                (*SITES, 17),
                0.2,
            ),
            "brand": _default_or_random(rng, "Forecourt", (None, True, "é" * 256)),
            "address": _default_or_random(
                rng, '1 "High" St: 5', ("😀" * 255, "a\\", "x" * 6000)
            ),
            "postcode": _default_or_random(
                rng, rng.choice(POSTCODES), ("P" * 20, "P" * 21)
            ),
            "location": _default_or_random(
                rng,
                {"latitude": 51.5, "longitude": "-0.1"},
                (None, [51.5, -0.1], "here"),
            ),
            "prices": _default_or_random(rng, prices, (None, [139.9])),
        }
        return _default_or_random(rng, station, (None, 5, {}))

    stations_key = _default_or_random(rng, "stations", ("Stations", "STATIONS"))
    feed = {
        "last_updated": _default_or_random(
            rng, last_updated, ("30/02/2024 09:00:00", "1/2/2024 9:00:00", None, 5)
        )
    }
    feed[stations_key] = [generate_entry() for _ in range(rng.randint(1, 5))]
    body = json.dumps(
        feed, indent=rng.choice((None, 1)), ensure_ascii=rng.random() < 0.5
    )
    return _default_or_random(rng, body, BAD_BODIES, 0.15)


def _format_feed_timestamp(day_number: int, hours: float) -> str:
    return f"{instant(day_number, hours):%d/%m/%Y %H:%M:%S}"


def _files(rng: Random) -> list[tuple]:
    day_numbers = (-1, 0, 20, 21, *range(LAST_DAY, LAST_DAY + 3))
    day_by_path = {
        f"{name}/{day_name(day_number)}.json": day_number
        for name in (*RETAILERS, "Unlisted")
        for day_number in day_numbers
    }
    edge_case_paths = (
        "notes.txt",
        "Acme/2024_02_30.json",
        "Acme/old/2024_01_20.json",
        "Acme/2024_01_20.JSON",
        "Acme/.hidden",
    )
    edge_case_paths += (
        "Acme",
        "./2024_01_20.json",
        "Acme/2024-01-20T09:00.json",
        "_a=b/2024_01_20.json",
    )
    files = [
        (
            path,
            instant(day_number, 8),
            _generate_feed_body(
                rng, _format_feed_timestamp(day_number - rng.randint(-1, 2), 23.5)
            ),
        )
        for path, day_number in (
            day_by_path | dict.fromkeys(edge_case_paths, 1)
        ).items()
    ]
    return files + [
        (f"Silent/{day_name(n)}.json", instant(n), body)
        for n, body in enumerate(BAD_BODIES, start=5)
    ]


def _generate_responses(rng: Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(1000), 40):
        day_number = LAST_DAY + rng.randint(2, 3)
        status = _default_or_random(rng, 200, (399, 400, 503, None), 0.4)
        body = (
            _generate_feed_body(rng, _format_feed_timestamp(day_number, 8))
            if status
            else None
        )
        fetched_at = instant(day_number, rng.choice((9, 9, 30)))
        rows.append(
            (
                response_id,
                rng.choice(RETAILERS),
                day(day_number),
                fetched_at,
                status,
                body,
            )
        )
    return [
        *rows,
        (1000, "Silent", day(LAST_DAY + 3), instant(LAST_DAY + 3), 200, BAD_BODIES[2]),
    ]


def generate_pushes(rng: Random) -> list[tuple]:
    """Generate pushes aligned to half-hour intervals so they hit the wave, alert and lateness thresholds exactly."""
    rows = []
    for push_id in rng.sample(range(1000), 300):
        day_number = rng.choice((38, 40, 41, 42))
        hours = rng.randint(-8, 20) / 2
        delay = timedelta(
            hours=_default_or_random(rng, 0.1, (-1, 24, 24.001, 200), 0.3)
        )
        retailer = rng.choice((*RETAILERS, "Acme", "Acme"))
        rows.append(
            (
                push_id,
                retailer,
                instant(day_number, hours) + delay,
                _generate_feed_body(rng, _format_feed_timestamp(day_number, hours)),
            )
        )
    for push_id, year in enumerate(("0224", "2204"), start=1000):
        rows.append(
            (
                push_id,
                "Acme",
                instant(41),
                make_feed_document({"s1": 150.9}).replace("2024", year),
            )
        )
    return rows + rng.choices(rows, k=40)


def _generate_stored_stations(rng: Random) -> list[tuple]:
    timestamps = (instant(2), instant(3), None)
    return [
        (
            site_id,
            "Acme",
            "Old name",
            None,
            _default_or_random(rng, "AB1 2CD", POSTCODES, 0.4),
            1.0,
            None,
            rng.choice(timestamps),
        )
        for site_id in (*SITES[1:], PLACEHOLDER_SITE_ID, "closed")
        for _ in range(rng.choice((1, 1, 3)))
    ]


def _generate_stored_periods(rng: Random) -> list[dict]:
    rows = []
    for _ in range(200):
        start_day = rng.randint(-25, 3)
        e10 = _default_or_random(
            rng,
            Decimal("139.9"),
            (*map(Decimal, ("99.999", "100", "300", "300.001")), None),
            0.4,
        )
        rows.append(
            {
                "site_id": rng.choice((*SITES, *[PLACEHOLDER_SITE_ID] * 10)),
                "price_e10_pence": e10,
                "price_e10_gbp": e10 and round(e10 / 100, 2),
                "valid_from": _default_or_random(rng, day(start_day), (None, day(3))),
                "valid_to": _default_or_random(
                    rng, day(start_day + rng.randint(-1, 6)), (None,), 0.15
                ),
            }
        )
    return rows + rng.choices(rows, k=10)
