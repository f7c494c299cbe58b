"""Pure Python reference decoder for JSON payloads, used to verify the Spark decoder."""

import base64
import json
import re
from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import REQUEST_SCHEMA, write_parquet
from tests.comparison import INPUT_TABLES

_ARRAY_FIELDS = {
    "resource_metrics",
    "scope_metrics",
    "metrics",
    "data_points",
    "attributes",
    "metadata",
}
_OBJECT_FIELDS = {
    "resource",
    "value",
    "gauge",
    "histogram",
    "summary",
    "exponential_histogram",
}


def decode_folder(
    source_dir: str, target_dir: Path, apply_corrections: bool = False
) -> str:
    """Decode valid payloads into ``metric_requests`` in ``target_dir`` and symlink the other inputs.

    If ``apply_corrections`` is set, each invalid payload falls back to its latest valid correction,
    with the correction ID as the sender.
    """

    def read_table(name: str) -> list[dict]:
        return pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()

    corrections = defaultdict(list)
    for row in sorted(
        read_table("payload_corrections"), key=lambda row: -row["correction_id"]
    ):
        corrections[row["payload_id"]] += [
            (str(row["correction_id"]), row["body"])
        ] * apply_corrections
    rows = []
    for payload in read_table("metric_payloads"):
        for sender, body in [
            (None, payload["body"]),
            *corrections[payload["payload_id"]],
        ]:
            with suppress(ValueError, TypeError, AttributeError):
                decoded = _decode_object(json.loads(body)) | {"sender": sender}
                rows.append(payload | decoded | {"request_id": payload["payload_id"]})
                break
    write_parquet(target_dir / "metric_requests.parquet", rows, REQUEST_SCHEMA)
    for name in set(INPUT_TABLES) - {"metric_requests"}:
        (target_dir / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))
    return str(target_dir)


def _decode_object(json_object: dict) -> dict:
    fields = {
        re.sub("([A-Z])", r"_\1", name).lower(): value
        for name, value in json_object.items()
    }
    return {
        name: _decode_field(name, value)
        for name, value in fields.items()
        if value is not None
    }


def _decode_field(name: str, value: object) -> object:
    if name in _ARRAY_FIELDS:
        return [_decode_object(element) for element in value]
    if name in _OBJECT_FIELDS or (name == "sum" and isinstance(value, dict)):
        return _decode_object(value)
    if name in ("as_double", "double_value", "sum"):
        return float(value)
    if name in ("as_int", "int_value"):
        return int(value)
    if name == "bytes_value":
        return base64.b64decode(value)
    if name in ("array_value", "kvlist_value"):
        unwrapped = _unwrap_value({name.replace("_v", "V"): value})
        text = json.dumps(
            unwrapped, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        return re.sub(r"(?<=\d)e-0", "e-", text)
    return value if name in ("name", "key", "string_value", "bool_value") else None


def _unwrap_value(wrapped: dict | None) -> object:
    for name, value in (wrapped or {}).items():
        if name == "arrayValue":
            return [_unwrap_value(element) for element in value.get("values", ())]
        if name == "kvlistValue":
            return {
                pair["key"]: _unwrap_value(pair.get("value"))
                for pair in value.get("values", ())
            }
        is_integer = name == "intValue" or (
            isinstance(value, float) and value.is_integer()
        )
        return int(value) if is_integer else value
    return None
