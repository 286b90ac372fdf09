"""Per-tenant lake layout.

``<root>/<layer>/tenants/<tenant>/[<source>/]<object>/`` followed by Hive
partition folders.  Tenant and source keep their case; object names are
lower-cased.  Bronze partitions by region, country and run date (append-only);
Silver puts the run date first so that one date's snapshot is one folder that a
rerun replaces whole; Gold partitions by region and country so that serving
reads prune to a country or region.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

LAYERS = ("bronze", "silver", "gold")

# Characters that would escape a path segment or act as a glob in Hadoop paths.
_UNSAFE = re.compile(r"[/\\*?\[\]{}]")

BRONZE_PARTITIONS = ("region", "country", "year", "month", "day")
SILVER_DATE_PARTITIONS = ("year", "month", "day")
SILVER_PARTITIONS = ("region", "country")
GOLD_PARTITIONS = ("region", "country")


def check_segment(value: str, what: str) -> str:
    """Reject empty segments and segments holding '/', '..' or glob characters."""
    if value is None or value == "" or value.strip() != value:
        raise ValueError(f"invalid {what} path segment: {value!r}")
    if ".." in value or _UNSAFE.search(value) or value.startswith("."):
        raise ValueError(f"invalid {what} path segment: {value!r}")
    return value


def tenant_root(root: str, layer: str, tenant: str) -> str:
    """Folder holding everything that one tenant has in ``layer``."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root.rstrip('/')}/{layer}/tenants/{check_segment(tenant, 'tenant')}/"


def object_root(root: str, layer: str, tenant: str, obj: str, source: str | None = None) -> str:
    """Folder holding one tenant's table for ``obj`` in ``layer``."""
    parts = [tenant_root(root, layer, tenant).rstrip("/")]
    if layer == "bronze":
        if source is None:
            raise ValueError("a bronze path needs a source system")
        parts.append(check_segment(source, "source"))
    parts.append(check_segment(obj.lower(), "object"))
    return "/".join(parts) + "/"


def partition_path(
    root: str,
    layer: str,
    tenant: str,
    obj: str,
    source: str | None = None,
    region: str | None = None,
    country: str | None = None,
    run_date: datetime | None = None,
) -> str:
    """Path of one partition folder, each partition segment optional."""
    path = object_root(root, layer, tenant, obj, source)
    date_parts = []
    if run_date is not None:
        d = utc_date_parts(run_date)
        date_parts = [f"year={d[0]}", f"month={d[1]}", f"day={d[2]}"]
    place = []
    if region is not None:
        place.append(f"region={region.lower()}")
    if country is not None:
        place.append(f"country={country.lower()}")
    segs = date_parts + place if layer == "silver" else place + date_parts
    return path + "".join(s + "/" for s in segs)


def utc_date_parts(ts: datetime) -> tuple[str, str, str]:
    """Zero-padded UTC (year, month, day) of a run time."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    u = ts.astimezone(timezone.utc)
    return f"{u.year:04d}", f"{u.month:02d}", f"{u.day:02d}"
