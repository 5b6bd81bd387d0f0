"""Small input tables of edge cases. All data is synthetic and deliberately corrupted.

Low client and page cardinality causes key collisions, and time gaps fall on both sides of every
threshold. The data is skewed: one client has a third of the rows, half of them in a single second.
Timestamps cover the daylight saving gap in the tests' time zone.
"""

import random
from datetime import datetime, timedelta

from tests.support import make_request, make_log_line, add_row_numbers

GATEWAY_IP = "203.0.113.7"
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

_ORIGIN = "https://shop.example"
_BASE_TIMES = [
    datetime(2024, 2, 12),
    datetime(2024, 2, 18, 23, 40),
    datetime(2024, 2, 29, 23, 59, 30),
    DST_GAP_TIME - timedelta(days=7),
    DST_GAP_TIME - timedelta(hours=1),
]
_GAP_SECONDS = [0, 0, 0, 1, 1, 2, 59, 60, 299, 300, 301, 1799, 1800, 1801, 3600, 3601]
_CLIENTS = [
    *(f"10.0.{n // 4}.{n * 13}" for n in range(16)),
    *(
        "NA",
        "",
        " ",
        " 10.0.0.0",
        "010.000.001.052",
        "10.0.0.256",
        "10.0.0",
        "2001:db8::1",
    ),
    *("255.255.255.255", "0.0.0.0", "Ａ", "\U0001f600", "１.２.３.４"),
]
_PAGES = [
    *(f"/product/{product_id}/x" for product_id in (1, 2, 3, 10, "01", 99)),
    *(["/", "/cart/add", "/checkout", "/order/confirm"] * 2),
    *(
        "/login",
        "/static/a",
        "/image/1",
        "/static",
        "/product/7",
        "/product/x/",
        "//",
        "",
        "NA",
    ),
    *("no/slash", "/Ａ", "/\U0001f600", '/a,"b"\\', " /padded ", "NaN", "/two\nlines"),
]
_REFERERS = [
    *(_ORIGIN + page for page in _PAGES),
    *(["NA"] * 8),
    *(
        _ORIGIN,
        f"{_ORIGIN}/check-out?",
        f"{_ORIGIN}.evil.example/",
        "HTTPS://SHOP.EXAMPLE/",
    ),
    *(
        "http://www.shop.example:80/",
        "https://WWW.Böse.example?q",
        "https://www.www.a.example#x",
    ),
    *(
        "https://böse.example/",
        "://",
        "http://",
        "app1://x",
        "-",
        "",
        " nan ",
        "http://www./",
    ),
]
_AGENTS = [
    "Browser/1.0",
    "browser/1.0 FETCH++",
    "LÄDCHEN 端末",
    "a_b",
    "axb",
    "NA",
    "",
    'q\\"',
]
_METHODS = ["GET"] * 6 + ["POST"] * 4 + ["HEAD", "get", "PUT", "PROPFIND", "NA", " GET"]
_STATUSES = [200] * 12 + [
    304,
    299,
    300,
    399,
    401,
    403,
    404,
    404,
    410,
    500,
    599,
    600,
    99,
    100,
    -1,
]
_SIZES = [0.0, 0.01, 0.1, 0.2, 1.0, 1023.99, 1024.0, 29.86, 2539062.5]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "30/Feb/2024:01:00:00 +0000",
        "29/Feb/2023:01:00:00 +0000",
        "4/Mar/2024:01:00:00 +0100",
    ),
    *(
        "04/MAR/2024:01:00:00 -0330",
        "04/mar/2024:24:00:00 +0000",
        "04/Mar/2024:01:00:60 +0000",
    ),
    *(
        "04/Mar/2024:010:00:00 +1800",
        "Mar/4/2024:1:00:00 +1801",
        "04/Mar/2024:01:00:00",
    ),
    *(
        "04/Mar/2024:01:00:00 +0060",
        "04/Mar/2024:01:00:00  +0000",
        " 04/Mar/2024:01:00:00 +0000",
    ),
    *(
        "04/Mär/2024:01:00:00 +0000",
        "04/March/2024:01:00:00 +0000",
        "04/Mar/2024:01:00:00x",
    ),
    *(
        "04/Mar/2024:01:00:00\t",
        "04/Xyz/2024:01:00:00 +0000",
        "04/Mar/2024:01:60:00 -0000",
    ),
    *("-", "NA", "04/Mar/2024:100:00:00 +0000", "０4/Mar/2024:01:00:00 +0000"),
]
_URLS = [
    *(
        "/",
        "/a-b.c?d=%20&e=$|,#",
        "-",
        "/a b",
        "/ü+x",
        "/search/?q=Lamp",
        "/search/?p=1&q=+lamp++",
    ),
    *(
        "/search/?q=%C3%84+b",
        "/search/?q=%C3",
        "/search/?q=%2",
        "/search/?q=",
        '/q\\"x',
    ),
]


def _random_client_times(rng: random.Random, count: int) -> list[tuple[str, datetime]]:
    events = [(GATEWAY_IP, DST_GAP_TIME)] * (count // 6)
    while len(events) < count:
        client = GATEWAY_IP if rng.random() < 0.2 else rng.choice(_CLIENTS)
        time = rng.choice(_BASE_TIMES) + timedelta(hours=rng.choice([0, 0, 5, 9]))
        for _ in range(rng.randint(1, 20)):
            time += timedelta(seconds=rng.choice(_GAP_SECONDS))
            events.append((client, time))
    return events


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _random_hits(rng: random.Random, count: int) -> list[dict]:
    choices = {
        "method": _METHODS,
        "request": _PAGES,
        "status_code": _STATUSES,
        "size_in_kb": _SIZES,
        "referer": _REFERERS,
        "user_agent": _AGENTS,
    }
    return [
        _with_nulls(
            rng,
            make_request(
                *event, **{name: rng.choice(values) for name, values in choices.items()}
            ),
        )
        | {"referer_present": rng.choice("YN")}
        for event in _random_client_times(rng, count)
    ]


def _abuse_pattern_hits(rng: random.Random) -> list[dict]:
    """Generate brute-force logins, polling and a chain of scanners, which random data would lack."""
    rows = []
    for client_index, client in enumerate(_CLIENTS):
        time = rng.choice(_BASE_TIMES)
        for step in range(24):
            time += timedelta(seconds=rng.choice([0, 1, 150, 299, 300, 300, 300, 301]))
            status = rng.choice([401] * 9 + [302])
            rows.append(
                make_request(
                    client, time, method="POST", request="/login", status_code=status
                )
            )
            if step <= client_index and rng.random() < 0.9:
                rows.append(
                    make_request(
                        client,
                        _BASE_TIMES[-1] + timedelta(minutes=9 * step),
                        request="/up",
                    )
                )
        for path_id in range(client_index, client_index + rng.choice([1, 2, 6, 7])):
            rows.append(
                make_request(
                    client,
                    datetime(2024, 2, 25),
                    request=f"/p{path_id}",
                    status_code=404,
                )
            )
    return [*rows, make_request(None, None, request="/p9")]


def _random_log_line(rng: random.Random, client: str, time: datetime) -> str:
    line = make_log_line(
        rng.choice([client] * 12 + ["-", f"  {client}", "\t"]),
        rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else time,
        rng.choice([*_METHODS, "-", "GET\t"]),
        rng.choice(_URLS),
        rng.choice([*_STATUSES, "-", "2x0", "0200", "9" * 11]),
        rng.choice([0, 128, 384, 30577, "-", "n/a", 2**33, "1e3", "-512", "NaN"]),
        rng.choice(["-", "-", "NA", " NA", "http://a.example/", 'a\\"b', "", "x\\\\"]),
        rng.choice([*_AGENTS, "-", " "]),
    )
    corrupted_lines = [
        *("", "   ", "[warn] reopening log", line[: rng.randrange(len(line))]),
        *(
            line.replace("- -", "- alex", 1),
            f'{line} "10.9.9.9" rest',
            f"{line} {line}",
        ),
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.15 else line


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    hits = _random_hits(rng, 3000) + _abuse_pattern_hits(rng)
    rng.shuffle(hits)
    late_requests = [
        row | {"batch_no": batch_no}
        for batch_no in (1, 2, 5)
        for row in add_row_numbers(_random_hits(rng, 60) + rng.sample(hits, 30))
    ]
    lags = [0, 0, 0.5, 1, -7, 3600, 3601, 90000]
    lines = [
        {
            "server": rng.choice(["web00", "web00", "web01", ""]),
            "arrived_at": time + timedelta(seconds=rng.choice(lags)),
            "value": _random_log_line(rng, client, time),
        }
        for client, time in _random_client_times(rng, 2000)
    ]
    raw_requests = [
        _with_nulls(
            rng,
            {name: None if value is None else str(value) for name, value in row.items()}
            | {
                "datetime": rng.choice(
                    [*_EDGE_CASE_TIMESTAMPS, "10/Mar/2024:02:30:00 +0100"]
                )
            },
        )
        | {"row_id": str(index * 2**28)}
        for index, row in enumerate(hits[:400])
    ]
    base_ip = 10 * 2**24
    ip_ranges = [
        (base_ip, base_ip + 2**24),
        (base_ip, base_ip + 255),
        (base_ip, base_ip + 255),
        (base_ip + 300, base_ip + 308),
    ]
    ip_ranges += [
        (base_ip + 13, base_ip + 13),
        (9, 5),
        (-5, 0),
        (2**31, 2**40),
        (base_ip + 600, base_ip + 70000),
    ]
    markers = ["fetch++", "LÄDCHEN", "a_b", "BROWSER/", "q", "never"]
    return {
        "cleansed_requests": add_row_numbers(hits),
        "late_requests": late_requests + rng.sample(late_requests, 20),
        "access_lines": add_row_numbers(lines + rng.sample(lines, 200), "line_id"),
        "raw_requests": raw_requests,
        "erasure_requests": add_row_numbers(
            ({"client_ip": client} for client in [*_CLIENTS[:6] * 2, "10.9.9.9"]),
            "erasure_id",
        ),
        "template_lines": add_row_numbers(lines[-40:], "line_no"),
        "bot_labels": [
            {
                "client_ip": client,
                "is_bot": rng.choice([True, False, False, None]),
                "reviewed_at": datetime(2024, 3, rng.choice([11, 17, 18])),
            }
            for client in [*_CLIENTS[3:], "10.9.9.9"]
        ],
        "ip_blocks": [
            {
                "block_id": -index,
                "first_ip": first_ip,
                "last_ip": last_ip,
                "network": f"net{index}",
                "network_kind": "home",
                "country": rng.choice(["XA", None]),
            }
            for index, (first_ip, last_ip) in enumerate(ip_ranges)
        ],
        "agent_rules": [
            {
                "rule_id": n,
                "marker": marker,
                "agent_family": f"family{n % 4}",
                "is_bot": n < 3,
            }
            for n, marker in enumerate(markers)
        ],
    }
