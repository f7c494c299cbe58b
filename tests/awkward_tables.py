"""Generate small, random synthetic input tables with a high density of edge cases.

Values are drawn from short lists and timestamps from a coarse grid, so ties, duplicates and exact
boundary values occur frequently.
"""

import base64
import json
import math
import re
from pathlib import Path
from random import Random

from gaugeyard.plans import site
from gaugeyard.sources import schemas
from tests.builders import REQUEST_SCHEMA, at, build_attributes, nanos, write_parquet

SERVICES = ["checkout", "Checkout", "it's a/b"]
METRICS = [site.HTTP_REQUESTS, site.CPU, "a`b=c", "", None]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -4.0]
EDGE_CASE_KEYS = [
    "",
    None,
    "Zone",
    "zone",
    "k=,\\",
    "ts",
    "val",
    "day",
    "c0",
    "é",
    "😀",
    "￿",
]
EDGE_CASE_VALUES = [
    *(
        "",
        "5",
        "a,b=c\\",
        "line\nbreak",
        " ",
        "'; --",
        5,
        5.0,
        1e21,
        1e-7,
        True,
        b"\xff" * 70,
    ),
    *(None, {}, {"array_value": "[1]"}, {"kvlist_value": "{}", "int_value": 2**63 - 1}),
]
NESTED_WIRE_VALUES = {
    "array_value": {"values": [{"intValue": "1"}]},
    "kvlist_value": {},
}


def write(output_dir: Path, seed: int, fraction: float = 1.0) -> str:
    """Write all input tables. A ``fraction`` of 0 produces empty tables."""
    random = Random(seed)
    requests = _make_requests(random)
    tables = {
        "metric_requests": (requests, REQUEST_SCHEMA),
        "metric_payloads": (_make_payloads(random, requests), schemas.PAYLOADS),
        "stored_points": (_make_stored_points(random), schemas.STORED_POINTS),
        "store_tables": (_make_store_tables(), schemas.STORE_TABLES),
        "trace_spans": (_make_spans(random), schemas.SPANS),
        "span_rules": (_make_span_rules(), schemas.SPAN_RULES),
        "sensor_readings": (_make_readings(random), schemas.READINGS),
        "reading_lookups": (_make_lookups(), schemas.LOOKUPS),
    }
    corrections = _make_corrections(Random(seed), tables["metric_payloads"][0])
    tables["payload_corrections"] = (corrections, schemas.CORRECTIONS)
    for name, (rows, schema) in tables.items():
        shuffled = random.sample(rows, int(len(rows) * fraction))
        write_parquet(output_dir / f"{name}.parquet", shuffled, schema)
    return str(output_dir)


def _random_list(random: Random, make_item, max_length: int) -> list | None:
    if random.random() < 0.05:
        return None
    return [make_item(random) for _ in range(random.randint(0, max_length))]


def _random_edge_case_pairs(random: Random, probability: float) -> list[tuple]:
    n_pairs = random.randint(1, 3) if random.random() < probability else 0
    return [
        (random.choice(EDGE_CASE_KEYS), random.choice(EDGE_CASE_VALUES))
        for _ in range(n_pairs)
    ]


def _random_number(random: Random, default: float) -> float | None:
    return random.choice(EDGE_CASE_NUMBERS) if random.random() < 0.1 else default


def _make_point(random: Random) -> dict:
    def make_buckets() -> dict | None:
        counts = _random_list(random, lambda r: r.randint(-1, 4), 5)
        offset = random.choice([None, -7, 3])
        return random.choice([None, {"offset": offset, "bucket_counts": counts}])

    time_nanos = nanos(20 * random.randint(-6, 72)) + 999
    bounds = random.choice(
        [[1.0, 2.5], [1.0, 2.5], [-3.0, 1e21], [2.0, 2.0], [1.0, math.inf], []]
    )
    return {
        "attributes": build_attributes(_random_edge_case_pairs(random, 0.12)) or None,
        "time_unix_nano": random.choice([None, 0, *[time_nanos] * 12]),
        "start_time_unix_nano": random.choice([None, 0, 0, 0, 7]),
        "as_double": random.choice(
            [None, _random_number(random, random.randint(0, 3) / 2)]
        ),
        "as_int": random.choice([None, 1, 2, 9]),
        "count": random.choice([None, -1, 0, 3, 5, 8, 13]),
        "sum": _random_number(random, float(random.randint(0, 50))),
        "explicit_bounds": bounds,
        "bucket_counts": random.choices(
            [0, 0, 1, 1, 19, 50, -1], k=random.choice([3, 3, 3, 2])
        ),
        "scale": random.choice([None, -11, -10, 0, 1, 3, 20, 21]),
        "zero_count": random.choice([None, -1, 0, 2]),
        "positive": make_buckets(),
        "negative": make_buckets(),
    }


def _make_metric(random: Random) -> dict:
    kinds = random.choices([*schemas.KINDS, "sum"], k=random.choice([0, 1, 1, 1, 1, 2]))
    return {
        "name": random.choice(METRICS),
        "unit": random.choice([None, "", "ms"]),
        "metadata": build_attributes(_random_edge_case_pairs(random, 0.2)),
        **{
            kind: {
                "data_points": _random_list(random, _make_point, 8),
                "aggregation_temporality": random.choice([1, 1, 1, 2, 2, 0, None]),
                "is_monotonic": random.choice([True, True, True, False, None]),
            }
            for kind in kinds
        },
    }


def _make_scope(random: Random) -> dict:
    scope = random.choice([None, {}, {"name": "web"}, {"name": "db"}])
    return {"scope": scope, "metrics": _random_list(random, _make_metric, 3)}


def _make_entry(random: Random) -> dict:
    pairs = [
        ("service.name", random.choice([*SERVICES, "checkout", "checkout", ""])),
        ("host.name", random.choice(["h1", "h1", "h2", ""])),
        *random.choice([[], [], [("service.name", "")]]),
        *_random_edge_case_pairs(random, 0.1),
    ]
    resource = (
        None if random.random() < 0.05 else {"attributes": build_attributes(pairs)}
    )
    return {"resource": resource, "scope_metrics": _random_list(random, _make_scope, 3)}


def _make_requests(random: Random) -> list[dict]:
    bodies = [_random_list(random, _make_entry, 4) for _ in range(150)]
    bodies += random.choices(bodies[:12], k=30)
    random.shuffle(bodies)
    return [
        {
            "request_id": (i - 20) * 300_000,
            "received_at": at(20 * (i * 72 // len(bodies) + random.randint(0, 2))),
            "sender": random.choice([None, "", "relay"]),
            "resource_metrics": body,
        }
        for i, body in enumerate(bodies)
    ]


def _make_payloads(random: Random, requests: list[dict]) -> list[dict]:
    """Serialise each request to a JSON payload with the same ID, and add some corrupted copies."""

    def to_wire_format(name: str, value: object) -> object:
        if name in NESTED_WIRE_VALUES:
            return NESTED_WIRE_VALUES[name]
        if isinstance(value, dict):
            fields = random.sample(list(value.items()), len(value))
            return {
                re.sub("_(.)", lambda m: m[1].upper(), k): to_wire_format(k, v)
                for k, v in fields
            }
        if isinstance(value, list):
            return [to_wire_format(name, element) for element in value]
        if isinstance(value, bytes):
            return base64.b64encode(value).decode()
        if isinstance(value, float) and not math.isfinite(value):
            return json.dumps(value)
        return random.choice([value, str(value)]) if type(value) is int else value

    rows = []
    for request in requests:
        payload = to_wire_format("", {"resource_metrics": request["resource_metrics"]})
        body = json.dumps(
            payload, indent=random.choice([None, 1]), ensure_ascii=random.random() < 0.5
        )
        rows.append(request | {"payload_id": request["request_id"], "body": body})
        if random.random() < 0.2:
            corrupt_body = random.choice([None, "", body[:-1], body + "}", f"[{body}]"])
            rows.append(
                request
                | {"payload_id": request["request_id"] + 1, "body": corrupt_body}
            )
    return rows


def _make_corrections(random: Random, payloads: list[dict]) -> list[dict]:
    """Pair random payload bodies, valid or corrupt, with valid, corrupt, unknown and null payloads' IDs."""
    payload_ids = [None, 7, *(payload["payload_id"] for payload in payloads)]
    return [
        {
            "correction_id": i,
            "payload_id": random.choice(payload_ids),
            "submitted_at": at(3000),
            "body": random.choice(payloads)["body"],
        }
        for i in range(300)
    ]


def _make_stored_points(random: Random) -> list[dict]:
    tag_sets = [
        {"host.name": "h1", "zone": "north", "http.status_code": "503"},
        {"host.name": "h1", "zone": "north"},
        {"host.name": "h2", "Zone": "a,b=c", "http.status_code": "200"},
        {},
    ]
    values_by_metric = {
        ("metrics_checkout", site.CPU): [
            0.1,
            0.3,
            0.7,
            0.9,
            0.95,
            0.95,
            0.96,
            0.97,
            1.0,
            9.0,
        ],
        ("metrics_Checkout", site.CPU): [0.5],
        ("metrics_checkout", site.MEMORY_USAGE): [100.0, 110.0, 125.0] * 10 + [50.0],
        ("metrics_checkout", site.MEMORY_LIMIT): [200.0, 0.0, None, None, None],
        ("metrics_auth", site.HTTP_REQUESTS): [0.0, 5.0, 5.0, 9.0],
        (site.GATEWAY_DB, site.QUEUE_DEPTH): [10.0, 700.0, 701.0, 800.0, 900.0],
    }
    rows = []
    for (db, metric), typical_values in values_by_metric.items():
        for tags in tag_sets:
            minute = -72 * 60
            end_minute = random.choice([-200, -40, 60])
            while minute <= end_minute:
                tag_pairs = [
                    *(
                        tags | random.choice([{}, {}, {"gone": ""}, {"gone": None}])
                    ).items()
                ]
                allow_edge_case = metric != site.MEMORY_USAGE or random.random() < 0.2
                val = random.choice(typical_values)
                rows.append(
                    {
                        "db": db,
                        "metric": metric,
                        "ts": at(minute),
                        "val": _random_number(random, val) if allow_edge_case else val,
                        "tags": random.sample(tag_pairs, len(tag_pairs)) or None,
                        "field_values": random.choice([None, [], [("origin", "sdk")]]),
                    }
                )
                minute += random.choice([0, 1, 1, 2, 10, 10, 20, 30, 40, 41, 60, 61])
    return rows


def _make_store_tables() -> list[dict]:
    rows = [
        ("metrics_checkout", site.CPU, ["zone", "host.name"], ["origin", "é"], 3, 36),
        ("metrics_checkout", "", None, None, None, None),
        ("metrics_auth", site.HTTP_REQUESTS, [], ["zone"], 0, -5),
        ("metrics_idle", "unused", ["host.name"], [], -1, 0),
    ]
    columns = "db", "metric", "key_tags", "field_names", "partition_num", "ttl_hours"
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_spans(random: Random) -> list[dict]:
    def sample_attributes(**choices: list) -> list | None:
        pairs = [
            (key.replace("_", "."), random.choice(values))
            for key, values in choices.items()
        ]
        return [pair for pair in pairs if random.random() < 0.8] or None

    rows = []
    for trace_index in range(40):
        n_spans = random.randint(1, 30)
        for i in range(n_spans):
            parent_indices = [
                0,
                0xFFFF,
                random.randrange(n_spans),
                *[max(i - 1, 0)] * 4,
            ]
            start = -10 * random.randint(0, 140)
            rows.append(
                {
                    "trace_id": f"{trace_index:x}",
                    "span_id": f"{i:x}",
                    "parent_span_id": random.choice(
                        [None, "", *(f"{index:x}" for index in parent_indices)]
                    ),
                    "name": random.choice([None, "", "get", "Get", "get ", "put"]),
                    "kind": random.choice([None, "SERVER", "CLIENT"]),
                    "status_code": random.choice(
                        [None, "OK", "ERROR", "ERROR", "ERROR", "ERROR"]
                    ),
                    "ts": random.choice([None, *[at(start)] * 15]),
                    "end_ts": random.choice(
                        [None, at(start - 1), at(start), *[at(10)] * 9]
                    ),
                    "attributes": sample_attributes(
                        messaging_system=["q", "", None], zone=["s", "", None]
                    ),
                    "resource_attrs": sample_attributes(
                        service_name=[*SERVICES, None],
                        host_name=["h1", "h2", ""],
                        zone=["north"],
                    ),
                }
            )
    return rows + random.choices(rows, k=60)


def _make_span_rules() -> list[dict]:
    rows = [
        (
            "name",
            "get",
            "calls",
            ["zone", "span_id"],
            ["zone", "host.name", "trace_id"],
        ),
        ("name", "put", "calls", ["host.name"], ["zone", "ts"]),
        ("name", "", "spans", None, None),
        ("attributes.messaging.system", "", "Calls/none", [], ["zone"]),
        ("attributes.", "x", "never", None, None),
        ("context.span_id", "1", "second", None, None),
        ("context.trace_id", "1", "second", None, None),
        ("parent_span_id", "", "roots", None, None),
    ]
    columns = "key_scope", "route_key", "target_table", "span_dimensions", "span_fields"
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_readings(random: Random) -> list[dict]:
    return [
        {
            "ts": at(690 + 5 * random.randint(0, 25) + random.choice([0, 0, 1])),
            "sid": random.choice([None, 1, 1, 1, 1, 2, 3]),
            "value": random.choice([*EDGE_CASE_NUMBERS, 0.1, 2.5, 7.0]),
            "flag": random.choice([None, 0, 1]),
        }
        for _ in range(300)
    ]


def _make_lookups() -> list[dict]:
    return [{"lookup_id": i, "sid": sid} for i, sid in enumerate([None, 1, 1, 2, 3, 4])]
