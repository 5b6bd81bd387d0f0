"""Pure-Python reference implementations of the log line rules, for testing the Spark versions."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

LINE_PATTERN = (
    r'(.+?) - - \[(.+?)\] "(.+?) (.+?) (.+?/.+?)" (.+?) (.+?) "(.+?)" "(.+?)"'
)
LINE_GROUPS = (
    "client_ip datetime method request protocol status_code size referer user_agent"
).split()


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def fields(line: str) -> dict[str, str]:
    match = re.search(LINE_PATTERN, line)
    return dict(zip(LINE_GROUPS, match.groups() if match else [""] * len(LINE_GROUPS)))


def request_key(row: dict) -> tuple:
    return row["client_ip"], row["datetime"], row["method"]


def tidy(text: str | None) -> str | None:
    return (text or "").strip(" \t\n\v\f\r") or None


def to_kilobytes(size: str) -> float | None:
    try:
        size_bytes = Decimal(size)
    except InvalidOperation:
        return None
    if not size_bytes.is_finite():
        return None
    return float((size_bytes / 1024).quantize(Decimal("0.01"), ROUND_HALF_UP))


def cleaned(line: str) -> dict:
    record = fields(line)
    record["request"] = "".join(c for c in record["request"] if c not in '%,|"#$&.=?-')
    record["size_in_kb"] = to_kilobytes(record.pop("size"))
    del record["protocol"]
    return {name: "NA" if value == "-" else value for name, value in record.items()}


def parse_local_timestamp(text: str | None) -> datetime | None:
    timestamp = (text or "").split(" ")[0]
    if not re.fullmatch(r"\d\d/[A-Za-z]{3}/\d{4}(:\d\d){3}", timestamp, re.ASCII):
        return None
    try:
        return datetime.strptime(timestamp, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None


def parse_utc_timestamp(line: str) -> datetime | None:
    match = re.match(r"[^\[]*\[([^ \]]*) ([+-])(\d\d)([0-5]\d)\]", line, re.ASCII)
    if not match or not (local_time := parse_local_timestamp(match[1])):
        return None
    offset = timedelta(hours=int(match[3]), minutes=int(match[4]))
    if offset > timedelta(hours=18):
        return None
    return local_time - offset if match[2] == "+" else local_time + offset


def day_hour(timestamp: datetime | None) -> str | None:
    return timestamp and f"{timestamp.date()} {timestamp.hour}"


def count_requests(records: list[dict]) -> tuple[int, ...]:
    method_counts = Counter(record["method"] for record in records)
    return (
        len(records),
        method_counts["GET"],
        method_counts["POST"],
        method_counts["HEAD"],
    )


def per_device(records: Iterable[dict]) -> list[tuple]:
    groups = group_by(
        records, lambda row: (day_hour(row["datetime"]), row["client_ip"])
    )
    return [(*key, *count_requests(rows)) for key, rows in groups.items()]


def across_device(records: Iterable[dict]) -> list[tuple]:
    return [
        (hour, sum(row["client_ip"] is not None for row in rows), *count_requests(rows))
        for hour, rows in group_by(
            records, lambda row: day_hour(row["datetime"])
        ).items()
    ]
