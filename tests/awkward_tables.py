"""Small tables dominated by edge cases. All data, including the corrupted text, is synthetic.

Timestamps fall on a coarse grid within a few bursts, some spanning midnight, so that ties and exact boundaries
are common. One hot-key IP accounts for a third of the rows, and every column has nulls and inconsistent formatting.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vigilake.sources import datasets
from vigilake.topics import API, AUTH, FIREWALL, TOPICS, Topic

START = datetime(2026, 3, 2, tzinfo=UTC)
HOT_KEY_IP = "203.0.113.77"
_BUSY_HOURS = (0, 23.6, 26, 47.7, 60, 191.7, 200, 215.7, 227.7)
_INTERNAL_IPS = [f"10.0.0.{host}" for host in range(1, 25)]
_EXTERNAL_IPS = [f"245.{host % 3}.{host % 2}.{host}" for host in range(1, 25)]
_MALFORMED_IPS = ["", " 245.1.1.1", "245.01.1.1", "245.1.1.256", "245.1.1.1\n"]
_MALFORMED_IPS += ["2001:db8::1", "root", "Ａ", "\U0001f600"]
_USERNAMES = [f"user{i}" for i in range(14)] + [
    "root",
    "Root",
    "",
    "a b",
    "two\nlines",
    'q"uote\\',
    "245.1.1.1",
]
_INVALID_TIMESTAMPS = [
    "",
    "2026",
    "10:15:00",
    "2026-02-30T10:00:00Z",
    "2026-03-02T10:00:00.1234567Z",
    "now",
]


def _random_timestamp(rng: random.Random) -> datetime:
    event_time = START + timedelta(
        hours=rng.choice(_BUSY_HOURS), seconds=30 * int(rng.expovariate(1 / 25))
    )
    return event_time + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))


def _random_timestamp_string(rng: random.Random, event_time: datetime) -> str:
    naive_time = event_time.replace(tzinfo=None)
    offset_time = event_time.astimezone(
        timezone(timedelta(minutes=rng.choice([330, -300])))
    )
    variants = [
        event_time.isoformat(),
        f"{naive_time.isoformat()}Z",
        f" {naive_time} ",
        offset_time.isoformat(),
    ]
    return rng.choices(
        [rng.choice(variants), str(event_time.date()), rng.choice(_INVALID_TIMESTAMPS)],
        [94, 2, 4],
    )[0]


def _random_ip(rng: random.Random) -> str:
    return rng.choice(
        rng.choices(
            [[HOT_KEY_IP], _EXTERNAL_IPS, _INTERNAL_IPS, _MALFORMED_IPS],
            [34, 36, 20, 10],
        )[0]
    )


def _random_payload(rng: random.Random, topic: Topic, event_time: datetime) -> dict:
    username = rng.choice(_USERNAMES)
    status = rng.choices(["failed", "success", "Failed", "success "], [75, 19, 3, 3])[0]
    fields = {
        AUTH: {
            "username": username,
            "status": status,
            "port": rng.choice([22, 22, 0, 1, 65535, 65536]),
            "message": rng.choice(
                [
                    f"SSH login {status} for user {username}",
                    "SSH login failed for user x\n",
                    "Peer left",
                ]
            ),
        },
        FIREWALL: {
            "traffic_class": rng.choice(
                ["blocked", "allowed", "suspicious", "Blocked"]
            ),
            "action": rng.choices(
                ["blocked", "allowed", "dropped", "BLOCKED"], [45, 40, 10, 5]
            )[0],
            "source_port": rng.choice([1024, 50000, -1]),
            "destination_ip": rng.choice(
                [
                    _INTERNAL_IPS[0],
                    _INTERNAL_IPS[0],
                    rng.choice(_INTERNAL_IPS),
                    _random_ip(rng),
                ]
            ),
            "destination_port": rng.randrange(-1, 16),
            "protocol": rng.choice(["TCP", "UDP", "tcp"]),
            "threat_level": rng.choices(
                ["low", "medium", "high", "critical", "Critical"], [40, 25, 20, 5, 10]
            )[0],
            "bytes_transferred": rng.choices(
                [0, -5, 500_000, 1_000_000, 2**33], [10, 10, 50, 28, 2]
            )[0],
            "rule_name": f"RULE_{rng.randrange(1000, 1030)}",
            "firewall_id": rng.choices(["FW-1", "FW-2", "FW-3"], [80, 18, 2])[0],
        },
        API: {
            "method": rng.choice(["GET", "POST", "get"]),
            "endpoint": rng.choices(["/login", "/users", "/Login", ""], [70, 25, 4, 1])[
                0
            ],
            "status": rng.choice([200, 399, 400, 499, 500, 599, 600, 99]),
            "username": username,
            "response_time_ms": rng.choice(
                [0, -1, rng.randrange(5000), rng.randrange(5000), 2**31 - 1]
            ),
            "user_agent": rng.choice(["probe/1", "probe/2", "\U0001f600" * 3]),
            "request_id": rng.choice(["", "0", f"{rng.random():.3f}"]),
        },
    }[topic]
    fields |= {
        "timestamp": _random_timestamp_string(rng, event_time),
        "event_type": topic.name,
        topic.address: _random_ip(rng),
    }
    return {
        name: None if rng.random() < 0.03 else fields[name]
        for name in topic.payload.names
    }


def _random_arrival_timestamps(rng: random.Random, event_time: datetime) -> dict:
    kafka_time = event_time + timedelta(
        seconds=rng.choices(
            [0, 30, -90, 300, 600, 630, 90_000], [60, 20, 4, 4, 4, 4, 4]
        )[0]
    )
    return {
        "kafka_timestamp": kafka_time,
        "ingestion_timestamp": kafka_time
        + timedelta(seconds=rng.choice([0, 30, 60, -30])),
    }


def _generate_silver_rows(rng: random.Random, topic: Topic) -> list[dict]:
    rows = [
        _random_arrival_timestamps(rng, event_time)
        | _random_payload(rng, topic, event_time)
        for event_time in (_random_timestamp(rng) for _ in range(2500))
    ]
    redelivered_rows = [
        row | _random_arrival_timestamps(rng, row["kafka_timestamp"])
        for row in rng.sample(rows, 80)
    ]
    return [
        *rows,
        *rng.sample(rows, 120),
        *redelivered_rows,
        _random_arrival_timestamps(rng, START),
    ]


def _generate_beacon_rows(rng: random.Random) -> list[dict]:
    """Generate connections about every 1,000 seconds, with jitter at and just above 10% of that interval."""
    rows = []
    for host in _INTERNAL_IPS[:12]:
        event_time = START
        for _ in range(rng.choice([9, 10, 11, 16, 21])):
            event_time += timedelta(
                seconds=rng.choices(
                    [1000, 900, 1100, 1100.000001, 4000], [60, 10, 10, 12, 8]
                )[0]
            )
            connection = {
                "timestamp": event_time.isoformat(),
                "source_ip": host,
                "destination_ip": "245.9.9.9",
            }
            rows.append(_random_arrival_timestamps(rng, event_time) | connection)
    return rows


def _generate_raw_json(
    rng: random.Random, topic: Topic, event_time: datetime
) -> str | None:
    text = json.dumps(_random_payload(rng, topic, event_time))
    extra_fields = [
        '"status": "404"',
        '"status": "4044"',
        '"status": 4.5',
        '"port": 88000000000',
        '"source_port": true',
    ]
    extra_fields += [
        '"username": {"id": [1, 2]}',
        '"schema_rev": 2, "site": 7',
        '"Status": null',
        '"source_ip": "192.0.2.1"',
    ]
    malformed_payloads = [
        None,
        "",
        " \t\n",
        "{}",
        "relay lost 245.1.1.1.",
        text[:-9],
        f"[{text}]",
        f" {text} 245.1.1.1 #",
    ]
    return rng.choices(
        [
            text,
            f"{text[:-1]}, {rng.choice(extra_fields)}}}",
            rng.choice(malformed_payloads),
        ],
        [86, 10, 4],
    )[0]


def _generate_records(
    rng: random.Random, first_offset: int, partitions: list[int]
) -> list[dict]:
    records = []
    for name, topic in [
        *((topic.name, topic) for topic in TOPICS),
        ("Auth_logs", AUTH),
    ]:
        for partition in partitions:
            offset = first_offset
            for _ in range(rng.choice([1, 250, 400])):
                offset += rng.choices([1, 2, 40_000], [94, 5, 1])[0]
                event_time = _random_timestamp(rng)
                kafka_metadata = {
                    "topic": name,
                    "partition": partition,
                    "offset": offset,
                    "key": rng.choice([None, "relay"]),
                }
                records.append(
                    kafka_metadata
                    | _random_arrival_timestamps(rng, event_time)
                    | {"raw_json": _generate_raw_json(rng, topic, event_time)}
                )
    return records


def _to_kafka_record(record: dict) -> dict:
    def encode_with_invalid_utf8(text: str | None) -> bytes | None:
        return (
            None
            if text is None
            else text.encode().replace(b"relay", b"re\xff\xe2\x82lay")
        )

    kafka_fields = {
        "key": encode_with_invalid_utf8(record["key"]),
        "value": encode_with_invalid_utf8(record["raw_json"]),
        "timestamp": record["kafka_timestamp"],
    }
    return record | kafka_fields


def _generate_files_and_actions(rng: random.Random) -> tuple[list[dict], list[dict]]:
    sizes = [0, 1, 5000, 2**20, 2**27, 2**28 + 1, 2**29, 2**29 + 1, 2**30 - 1, 2**30]
    files, actions = [], []
    for i in range(900):
        file = {
            "path": f"part-{i}",
            "layer": rng.choice(["bronze", "silver", "gold"]),
            "topic": rng.choice("ab"),
        }
        if rng.random() < 0.95:
            files.append(
                file
                | {
                    "size_bytes": rng.choice(sizes),
                    "modified_at": START + timedelta(rng.randrange(11)),
                }
            )
        for action in rng.choices(
            ["add", "remove", "ADD"], [60, 35, 5], k=rng.randrange(4)
        ):
            actions.append(
                file
                | {
                    "action": action,
                    "committed_at": START + timedelta(rng.randrange(5)),
                }
            )
    return files, [*actions, *actions[:40], actions[0] | {"topic": "only logged"}]


def _generate_threat_ranges(rng: random.Random) -> list[dict]:
    networks = [
        "0.0.0.0/0",
        "245.0.0.0/8",
        "245.1.7.7/16",
        "245.1.1.0/24",
        "245.2.0.8/29",
        "245.1.1.1/32",
        "22/32",
    ]
    networks += [
        f"{HOT_KEY_IP}/32",
        "245.1.1.0/33",
        "245.1.1.0/024",
        " 245.0.0.0/16",
        "/32",
        "2001:db8::/48",
        None,
    ]
    return [
        {
            "range_id": 100 - i,
            "cidr": networks[i % len(networks)],
            "category": rng.choice(["botnet", None]),
            "confidence": rng.choice([20, 90, None]),
            "listed_at": _random_timestamp(rng),
            "expires_at": rng.choice([None, _random_timestamp(rng)]),
        }
        for i in range(56)
    ]


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in datasets.SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, datasets.location(str(output_dir), name))
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {topic.name: _generate_silver_rows(rng, topic) for topic in TOPICS}
    tables[FIREWALL.name] += _generate_beacon_rows(rng)
    ingested_records = _generate_records(rng, 2**32 - 100, [0, 1, 2])
    reingested_records = [
        row | {"ingestion_timestamp": row["ingestion_timestamp"] + timedelta(hours=1)}
        for row in ingested_records[::9]
    ]
    tables["bronze_records"] = [
        *ingested_records,
        *reingested_records,
        *ingested_records[::31],
    ]
    tables["wire_records"] = [
        _to_kafka_record(record)
        for record in _generate_records(rng, 2**32 + 100, [1, 2, 3])
    ]
    tables["lake_files"], tables["file_actions"] = _generate_files_and_actions(rng)
    tables["threat_ranges"] = _generate_threat_ranges(rng)
    return _write(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {})
