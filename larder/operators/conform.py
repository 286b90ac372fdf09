"""Silver: conform landed rows to each tenant's declared object.

The registry (objects, fields, mappings) is metadata of bounded size: a few
rows per tenant, independent of data volume.  It is read once on the driver and
compiled into column expressions, so that mapping, typing, filling and
validation of every tenant's rows is a single map-only projection with no join
and no shuffle.  Tenants sharing an expression share one ``CASE`` branch, so the
projection grows with the number of distinct mappings rather than tenants.

The newest version per key is chosen with a grouped ``max`` over a struct whose
leading fields are the ordering keys.  Spark aggregates it partially on the map
side, so a hot key is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.parse import parse_as, spark_type, text_to_timestamp
from larder.functions.transforms import allowed, lenient_sql


@dataclass(frozen=True)
class FieldSpec:
    """One declared field of a business object."""

    id: int
    name: str
    data_type: str
    is_required: bool
    is_unique_key: bool
    default_value: str | None = None


@dataclass(frozen=True)
class MappingSpec:
    """Source field of one source system feeding one object field."""

    id: int
    source_system: str
    source_field: str
    target_field: str
    transform: str | None = None


@dataclass(frozen=True)
class ObjectSpec:
    """A tenant's active business object with its fields and mappings."""

    tenant_id: str
    name: str
    object_id: int
    fields: tuple[FieldSpec, ...] = ()
    mappings: tuple[MappingSpec, ...] = field(default=())

    def field(self, name: str) -> FieldSpec | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    def source_mappings(self, source_system: str, source_fields: tuple[str, ...]) -> dict[str, MappingSpec]:
        """Winning mapping per target field for one source.

        A source field mapped twice keeps its higher mapping id; a mapping whose
        source field the source does not send is skipped.  If two source fields
        reach one target, the higher mapping id wins.
        """
        by_source_field: dict[str, MappingSpec] = {}
        for m in sorted(self.mappings, key=lambda m: m.id):
            if m.source_system == source_system and m.source_field in source_fields:
                by_source_field[m.source_field] = m
        by_target: dict[str, MappingSpec] = {}
        for m in sorted(by_source_field.values(), key=lambda m: m.id):
            by_target[m.target_field] = m
        return by_target

    @property
    def unique_keys(self) -> tuple[str, ...]:
        return tuple(f.name for f in sorted(self.fields, key=lambda f: f.id) if f.is_unique_key)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f.name for f in sorted(self.fields, key=lambda f: f.id) if f.is_required)


def load_object_specs(business_objects: DataFrame, object_fields: DataFrame,
                      source_mappings: DataFrame, object_name: str) -> dict[str, ObjectSpec]:
    """Active ``object_name`` spec of every tenant that declares one.

    Registry tables are small and do not grow with the data, so they are
    collected (fields and mappings concurrently).  A tenant with two active
    objects of that name uses the newer.
    """
    objs = (business_objects.where((F.col("name") == object_name) & F.col("is_active"))
            .select("id", "tenant_id").collect())
    latest: dict[str, int] = {}
    for r in objs:
        if r.tenant_id not in latest or r.id > latest[r.tenant_id]:
            latest[r.tenant_id] = r.id
    ids = list(latest.values())
    if not ids:
        return {}
    field_rows = object_fields.where(F.col("object_id").isin(ids)).select(
        "id", "object_id", "name", "data_type", "is_required", "is_unique_key", "default_value")
    mapping_rows = source_mappings.where(F.col("object_id").isin(ids)).select(
        "id", "object_id", "source_system", "source_field", "target_field", "transform")
    with ThreadPoolExecutor(max_workers=2) as pool:
        got_fields, got_mappings = pool.map(lambda df: df.collect(), [field_rows, mapping_rows])
    fields = defaultdict(list)
    for r in got_fields:
        fields[r.object_id].append(FieldSpec(r.id, r.name, r.data_type, bool(r.is_required),
                                             bool(r.is_unique_key), r.default_value))
    maps = defaultdict(list)
    for r in got_mappings:
        maps[r.object_id].append(MappingSpec(r.id, r.source_system, r.source_field, r.target_field, r.transform))
    return {
        t: ObjectSpec(t, object_name, oid, tuple(sorted(fields[oid], key=lambda f: f.id)),
                      tuple(sorted(maps[oid], key=lambda m: m.id)))
        for t, oid in sorted(latest.items())
    }


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _branches(groups: dict[str, list[tuple[str, str]]], exprs: dict[str, str]) -> str | None:
    """SQL CASE over (source_system, tenant) groups, one branch per distinct expression.

    Rendered as one SQL expression so the whole projection of a target is a
    single parsed expression however many tenants share it.
    """
    whens = []
    for key, members in groups.items():
        by_source = defaultdict(list)
        for source, tenant in members:
            by_source[source].append(tenant)
        conds = [f"(source_system = {sql_text(source)} AND tenant_id IN "
                 f"({', '.join(sql_text(t) for t in sorted(tenants))}))"
                 for source, tenants in sorted(by_source.items())]
        whens.append(f"WHEN {' OR '.join(conds)} THEN {exprs[key]}")
    return f"CASE {' '.join(whens)} END" if whens else None


# Column with the values of a tenant's own unique key, where tenants declare different ones.
OWN_KEY = "_own_key"


@dataclass
class Conformer:
    """Compiled mapping of one object for every tenant and source."""

    specs: dict[str, ObjectSpec]
    source_fields: dict[str, tuple[str, ...]]
    source_schema: dict[str, T.StructType]

    def targets(self) -> list[str]:
        """Every target field some tenant maps, in declaration order."""
        order: dict[str, int] = {}
        for spec in self.specs.values():
            for source, fields in self.source_fields.items():
                for target, m in spec.source_mappings(source, fields).items():
                    f = spec.field(target)
                    rank = f.id if f is not None else 10**12 + m.id
                    order[target] = min(order.get(target, rank), rank)
        return sorted(order, key=lambda t: order[t])

    def declared_types(self, target: str) -> dict[str, str]:
        """The type that each tenant mapping a target declares for it (text if it declares none)."""
        types = {}
        for tenant, spec in self.specs.items():
            if any(target in spec.source_mappings(s, f) for s, f in self.source_fields.items()):
                decl = spec.field(target)
                types[tenant] = (decl.data_type or "string").lower() if decl else "string"
        return types

    def target_type(self, target: str) -> str:
        """Type of the column that tenants share: the one most of them declare, of equals the first by name."""
        counts = Counter(self.declared_types(target).values())
        return min(counts, key=lambda t: (-counts[t], t)) if counts else "string"

    def typed(self, target: str) -> Column:
        """A target's text cast to its tenant's own type, then held in the shared column's type."""
        shared = self.target_type(target)
        value = parse_as(F.col(target), shared)
        others: dict[str, list[str]] = defaultdict(list)
        for tenant, own in self.declared_types(target).items():
            if own != shared:
                others[own].append(tenant)
        for own, tenants in sorted(others.items()):
            held = parse_as(F.col(target), own)
            if {own, shared} != {"integer", "float"}:
                held = held.cast("string")
            value = F.when(F.col("tenant_id").isin(sorted(tenants)), held.try_cast(spark_type(shared))).otherwise(value)
        return value

    def text_columns(self, spark: SparkSession, use_transforms: bool) -> dict[str, Column]:
        """Each target's value as text, taken from the winning mapping."""
        out = {}
        checked: dict[tuple[str, str], bool] = {}
        for target in self.targets():
            groups: dict[str, list[tuple[str, str]]] = defaultdict(list)
            exprs: dict[str, str] = {}
            for tenant, spec in self.specs.items():
                for source, fields in self.source_fields.items():
                    m = spec.source_mappings(source, fields).get(target)
                    if m is None:
                        continue
                    if use_transforms and m.transform:
                        key = f"{source}|t|{m.transform}"
                        if (source, m.transform) not in checked:
                            checked[(source, m.transform)] = allowed(spark, m.transform, self.source_schema[source])
                        # The line break ends a comment that the transform may close with.
                        exprs[key] = (f"CAST(({m.transform}\n) AS STRING)" if checked[(source, m.transform)]
                                      else "CAST(NULL AS STRING)")
                    else:
                        key = f"{source}|c|{m.source_field}"
                        exprs[key] = f"CAST({sql_name(m.source_field)} AS STRING)"
                    groups[key].append((source, tenant))
            text = _branches(groups, exprs)
            out[target] = F.expr(text) if text is not None else F.lit(None).cast("string")
        return out

    def map_rows(self, spark: SparkSession, rows: DataFrame, use_transforms: bool = True,
                 keep: tuple[str, ...] = ()) -> DataFrame:
        """Targets as text next to the ``keep`` columns (one row per input row)."""
        cols = self.text_columns(spark, use_transforms)
        with lenient_sql(spark):
            return rows.select(*keep, *[c.alias(t) for t, c in cols.items()])

    def type_rows(self, mapped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Cast each text target to its declared type."""
        return mapped.select(*keep, *[self.typed(t).alias(t) for t in self.targets()])

    def fill_defaults(self, typed: DataFrame) -> DataFrame:
        """Fill nulls from each tenant's declared default, cast to the column's type."""
        cols = {}
        for target in self.targets():
            ttype = self.target_type(target)
            groups: dict[str, list[str]] = defaultdict(list)
            for tenant, spec in self.specs.items():
                decl = spec.field(target)
                if decl is not None and decl.default_value is not None:
                    groups[decl.default_value].append(tenant)
            if not groups:
                continue
            fill = None
            for default, tenants in sorted(groups.items()):
                value = parse_as(F.lit(default), ttype)
                cond = F.col("tenant_id").isin(sorted(tenants))
                fill = F.when(cond, value) if fill is None else fill.when(cond, value)
            cols[target] = F.coalesce(F.col(target), fill)
        return typed.withColumns(cols) if cols else typed

    def required_predicate(self) -> Column:
        """True for rows whose tenant's required fields are all present."""
        groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
        targets = set(self.targets())
        for tenant, spec in self.specs.items():
            groups[spec.required].append(tenant)
        pred = None
        for required, tenants in sorted(groups.items()):
            ok = F.lit(True)
            for name in required:
                if name in targets:
                    ok = ok & F.col(name).isNotNull()
                else:
                    ok = F.lit(False)
            cond = F.col("tenant_id").isin(sorted(tenants))
            pred = F.when(cond, ok) if pred is None else pred.when(cond, ok)
        return F.coalesce(pred, F.lit(False)) if pred is not None else F.lit(False)

    def keyed(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """``rows``, and the columns that tell a tenant's records apart.

        If tenants declare different unique keys, a column ``OWN_KEY`` is added
        that holds the values of each tenant's own.  Without a declared key only
        records that are equal in all mapped fields are one.
        """
        groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
        for tenant, spec in self.specs.items():
            groups[spec.unique_keys].append(tenant)
        shared = next(iter(groups), ())
        if len(groups) == 1 and shared and set(shared) <= set(rows.columns):
            return rows, ["tenant_id", *shared]
        own = F.lit(None).cast("array<string>")
        for keys, tenants in sorted(groups.items()):
            values = F.array(*[F.col(k).cast("string") if k in rows.columns else F.lit(None).cast("string")
                               for k in keys or self.targets()])
            own = F.when(F.col("tenant_id").isin(sorted(tenants)), values).otherwise(own)
        return rows.withColumn(OWN_KEY, own), ["tenant_id", OWN_KEY]


def fill_available(df: DataFrame) -> DataFrame:
    """Missing availability is quantity minus reserved (null if either is; may be negative)."""
    return df.withColumn("available_qty", F.coalesce(
        F.col("available_qty"), F.try_subtract(F.col("quantity"), F.col("reserved_qty"))))


def latest_per_key(rows: DataFrame, keys: list[str], order: list[Column | str],
                   payload: list[str]) -> DataFrame:
    """One row per ``keys``: greatest ``order`` values, nulls last, then ``payload``.

    Implemented as a grouped max over a struct, which Spark pre-aggregates per
    task, so a key holding a large share of the rows does not end in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                      *[F.col(p) for p in payload])
    return (rows.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col("_w")[p].alias(p) for p in payload]))


# Version order of a stock position: extraction time, then quantities.
VERSION_ORDER = ("quantity", "reserved_qty", "available_qty")
SILVER_META = ("_source_system", "_region", "_country", "_extracted_at", "_batch_id")


def version_fields(conformer: Conformer, keys: list[str]) -> tuple[list[Column], list[str]]:
    """What decides which version of a position is newest, and the columns that a version carries beside its ``keys``."""
    targets = conformer.targets()
    order = [text_to_timestamp(F.col("_extracted_at")), *[F.col(c) for c in VERSION_ORDER if c in targets]]
    return order, [t for t in targets if t not in keys] + list(SILVER_META)


def silver_positions(spark: SparkSession, bronze: DataFrame, conformer: Conformer, run_ts: datetime,
                     object_name: str = "inventory", job_name: str = "silver_transform",
                     apply_defaults: bool = False, before: DataFrame | None = None) -> DataFrame:
    """Current position per tenant and key from Bronze rows, and from earlier positions ``before`` if given.

    Map, type, derive availability, drop rows missing required fields, then
    keep the newest version per key.  Validation comes first, so a newer
    invalid row never hides an older valid one.
    """
    valid = valid_versions(spark, bronze, conformer, apply_defaults)
    if before is not None:
        valid = valid.select("tenant_id", *conformer.targets(), *SILVER_META)
        valid = valid.unionByName(before.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in valid.schema]))
    valid, keys = conformer.keyed(valid)
    order, payload = version_fields(conformer, keys)
    latest = latest_per_key(valid, keys, order, payload).drop(OWN_KEY)
    return latest.withColumns({
        "_silver_processed_at": F.lit(run_ts),
        "_silver_job": F.lit(job_name),
        "_object_name": F.lit(object_name),
    })


def valid_versions(spark: SparkSession, bronze: DataFrame, conformer: Conformer,
                   apply_defaults: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Mapped, typed, filled rows that carry every required field."""
    keep = ("tenant_id", "source_system", *SILVER_META, *extra)
    mapped = conformer.map_rows(spark, bronze, use_transforms=True, keep=keep)
    typed = conformer.type_rows(mapped, keep=keep)
    if apply_defaults:
        typed = conformer.fill_defaults(typed)
    if "available_qty" in conformer.targets():
        typed = fill_available(typed)
    return typed.where(conformer.required_predicate())
