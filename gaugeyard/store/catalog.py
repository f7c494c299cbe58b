"""Catalog metadata for a store's wide tables."""

import hashlib
import re
from dataclasses import dataclass, field

from gaugeyard.operators.inference import TAG

DEFAULT_PARTITIONS = 4
DEFAULT_TTL_HOURS = 24


@dataclass(frozen=True)
class TableOptions:
    """Options for creating tables. A ``ttl_hours`` of 0 selects the default TTL."""

    partitions: int = DEFAULT_PARTITIONS
    ttl_hours: int = 0

    def __post_init__(self):
        if self.partitions < 1:
            raise ValueError(f"partitions must be at least 1, not {self.partitions}")
        if self.ttl_hours < 0:
            raise ValueError(f"ttl_hours must not be negative, but is {self.ttl_hours}")


@dataclass(frozen=True)
class ColumnInfo:
    """Metadata for a tag or field column, determined by the first row that contained it."""

    role: str
    first_request_id: int | None = None
    added_later: bool = False


@dataclass
class TableInfo:
    """Metadata for a wide table. Loads only add columns and record non-key tags in ``late_tags``.

    Data files name tag and field columns by their position in ``columns``, so any string can be
    a column name and names that differ only in case do not collide.
    """

    db: str
    metric: str
    key_tags: list[str]
    partitions: int
    ttl_hours: int
    columns: dict[str, ColumnInfo] = field(default_factory=dict)
    first_request_id: int | None = None
    rows_expired: int = 0
    late_tags: list[str] = field(default_factory=list)

    @classmethod
    def new(
        cls,
        db: str,
        metric: str,
        key_tags: list[str],
        options: TableOptions,
        first_request_id: int | None = None,
    ) -> "TableInfo":
        """Create metadata for an empty table whose initial tag columns are its hash key."""
        keys = sorted(key_tags)
        ttl_hours = options.ttl_hours or DEFAULT_TTL_HOURS
        columns = dict.fromkeys(keys, ColumnInfo(TAG, first_request_id))
        return cls(
            db, metric, keys, options.partitions, ttl_hours, columns, first_request_id
        )

    @classmethod
    def from_dict(cls, data: dict) -> "TableInfo":
        columns = {
            name: ColumnInfo(**column) for name, column in data["columns"].items()
        }
        return cls(**data | {"columns": columns})

    @property
    def name(self) -> tuple[str, str]:
        return self.db, self.metric

    @property
    def folders(self) -> tuple[str, str]:
        """The database and table folder names."""
        return folder_name(self.db), folder_name(self.metric)

    def add_column(self, name: str, column: ColumnInfo) -> None:
        """Add a string column if it does not exist. It reads as '' for earlier rows."""
        self.columns.setdefault(name, column)


def folder_name(name: str) -> str:
    """Return a short, readable, filesystem-safe name with a hash suffix to avoid collisions."""
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:48]
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
