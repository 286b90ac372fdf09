"""How stock developed: daily totals, spells without stock, changes and unbooked movements, from every landed version."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_day
from larder.functions.parse import text_to_timestamp
from larder.operators.conform import Conformer, version_fields

_HOUR_US = 3_600_000_000
POSITION = ("tenant_id", "product_sku", "warehouse_code")


def daily_stock_history(valid: DataFrame, conformer: Conformer, last_day: date) -> DataFrame:
    """Stock per tenant and country at the end of each UTC day up to ``last_day``.

    ``valid`` holds all valid versions with their broker ``timestamp``.  A
    position is first reduced to its best version of each day; a running maximum
    then gives the version current at the day's end, by the same order as the
    current positions.  Only changes are added up per country, so a position that
    rests costs nothing on later days.  A country without positions has no row.
    """
    valid, keys = conformer.keyed(valid)
    order, payload = version_fields(conformer, keys)
    version = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *payload)
    days = valid.groupBy(*keys, utc_day(F.col("timestamp")).alias("day")).agg(F.max(version).alias("best"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    current = days.select(*keys, "day", F.max("best").over(by_day).alias("now")).select(
        "tenant_id", "day", F.struct(F.lower(F.trim("now._country")).alias("country"), "now.quantity").alias("now"),
        *keys[1:])
    moved = current.withColumn("before", F.lag("now").over(by_day)).where(~F.col("now").eqNullSafe(F.col("before")))
    signed = F.array(F.struct("now.*", F.lit(1).alias("sign")),
                     F.when(F.col("before").isNotNull(), F.struct("before.*", F.lit(-1).alias("sign"))))
    changes = (moved.select("tenant_id", "day", F.inline(F.array_compact(signed)))
               .groupBy("tenant_id", "country", "day")
               .agg(F.sum("sign").alias("positions"), F.sum(F.col("sign") * F.col("quantity").cast("long")).alias("quantity"),
                    F.sum(F.when(F.col("quantity") == 0, F.col("sign")).otherwise(0)).alias("out")))
    country = Window.partitionBy("tenant_id", "country").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(country), 1), F.lit(last_day))
    totals = changes.select("tenant_id", "country", F.sequence("day", until).alias("days"),
                            F.sum("positions").over(country).alias("positions"),
                            F.sum("quantity").over(country).alias("total_quantity"),
                            F.sum("out").over(country).alias("out_of_stock_positions"))
    return totals.where("positions > 0").select("tenant_id", "country", F.explode("days").alias("day"), "positions",
                                                "total_quantity", "out_of_stock_positions")


def stockout_episodes(valid: DataFrame, keys: tuple[str, ...] = POSITION) -> DataFrame:
    """Every spell in which a position had a quantity of zero, with its start, end and number of versions.

    Versions count once per extraction time, with the greatest quantity sent for
    it; versions without a time are left out.  The number of versions with stock
    before a version tells its spell: a spell shares it with the version that ends
    it.  That number is counted within each hour and carried across hours, so a
    position that sends very much is never sorted as a whole.
    """
    k = list(keys)
    times = (valid.withColumn("at", text_to_timestamp(F.col("_extracted_at"))).where(F.col("at").isNotNull())
             .groupBy(*k, "at").agg((F.max("quantity") != 0).alias("other"))
             .withColumn("hour", F.floor(F.unix_micros("at") / _HOUR_US)))
    before = (Window.unboundedPreceding, -1)
    hours = times.groupBy(*k, "hour").agg(F.count_if("other").alias("n")).select(*k, "hour", F.coalesce(
        F.sum("n").over(Window.partitionBy(*k).orderBy("hour").rowsBetween(*before)), F.lit(0)).alias("earlier"))
    inside = F.count_if("other").over(Window.partitionBy(*k, "hour").orderBy("at").rowsBetween(*before))
    numbered = times.withColumn("inside", inside).join(hours, [*k, "hour"])
    return (numbered.groupBy(*k, (F.col("earlier") + F.col("inside")).alias("spell"))
            .agg(F.min(F.when(~F.col("other"), F.col("at"))).alias("started_at"),
                 F.max(F.when(F.col("other"), F.col("at"))).alias("ended_at"),
                 F.count_if(~F.col("other")).alias("versions"))
            .where("versions > 0").drop("spell"))


def stock_change_drivers(valid: DataFrame, conformer: Conformer, start: datetime, end: datetime) -> DataFrame:
    """Why each country's stock changed between two times, by product: positions that came, went or stayed.

    ``valid`` holds all valid versions with their broker ``timestamp``; only what
    had been sent by a time counts for it.  Both states of a position come from one
    grouped pass.  A position that moves country is gone in one and new in the other.
    """
    valid, keys = conformer.keyed(valid)
    order, payload = version_fields(conformer, keys)
    version = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *payload)
    states = valid.where(F.col("timestamp") < F.lit(end)).groupBy(*keys).agg(
        F.max(F.when(F.col("timestamp") < F.lit(start), version)).alias("before"), F.max(version).alias("after"))

    def state(name: str):
        sku = F.col("product_sku" if "product_sku" in keys else f"{name}.product_sku")
        return F.struct(F.lower(F.trim(f"{name}._country")).alias("country"), sku.alias("product_sku")), \
            F.col(f"{name}.quantity").cast("long")

    (old, old_quantity), (new, new_quantity) = state("before"), state("after")
    none = F.lit(0).cast("long")

    def part(place, before, after, came, went):
        return F.struct(place.alias("place"), before.alias("before"), after.alias("after"), came.alias("came"), went.alias("went"))

    parts = (F.when(F.col("before").isNull(), F.array(part(new, none, new_quantity, new_quantity, none)))
             .when(old == new, F.array(part(new, old_quantity, new_quantity, none, none)))
             .otherwise(F.array(part(old, old_quantity, none, none, -old_quantity),
                                part(new, none, new_quantity, new_quantity, none))))
    sums = (states.select("tenant_id", F.inline(parts)).groupBy("tenant_id", "place.country", "place.product_sku")
            .agg(F.sum("before").alias("quantity_before"), F.sum("after").alias("quantity_after"),
                 F.sum("came").alias("new_positions"), F.sum("went").alias("gone_positions"))
            .withColumn("change", F.col("quantity_after") - F.col("quantity_before")))
    largest = Window.partitionBy("tenant_id", "country").orderBy(F.abs("change").desc())
    return sums.select("tenant_id", "country", "product_sku", "quantity_before", "quantity_after", "change",
                       "new_positions", "gone_positions",
                       (F.col("change") - F.col("new_positions") - F.col("gone_positions")).alias("kept_positions"),
                       F.rank().over(largest).alias("rank"))


def stock_reconciliation(valid: DataFrame, issues: DataFrame, as_of: date) -> DataFrame:
    """Recorded stock against goods issued, per position and UTC month that ended by ``as_of``.

    Versions count as for spells without stock.  Falls between versions are added
    up within each hour first and then from hour to hour, so a position that sends
    very much is never sorted as a whole.  ``other_movement`` is what neither stock
    nor issues explain: positive for goods received, negative for goods missing.
    """
    k, end = list(POSITION), as_of.replace(day=1)
    times = (valid.withColumn("at", text_to_timestamp(F.col("_extracted_at"))).where(utc_day(F.col("at")) < F.lit(end))
             .groupBy(*k, "at").agg(F.max("quantity").cast("long").alias("quantity"))
             .withColumn("hour", F.floor(F.unix_micros("at") / _HOUR_US)))

    def fall(before, after):
        return F.greatest(before - after, F.lit(0))

    inside = Window.partitionBy(*k, "hour").orderBy("at")
    hours = (times.withColumn("fell", fall(F.lag("quantity").over(inside), F.col("quantity"))).groupBy(*k, "hour")
             .agg(F.sum("fell").alias("fell"), F.min_by("quantity", "at").alias("opened"),
                  F.max_by("quantity", "at").alias("closed"), F.min("at").alias("at")))
    across = fall(F.lag("closed").over(Window.partitionBy(*k).orderBy("hour")), F.col("opened"))
    month = F.trunc(utc_day(F.col("at")), "month").alias("month")
    stock = (hours.select(*k, month, "hour", "closed", (F.coalesce("fell", F.lit(0)) + F.coalesce(across, F.lit(0))).alias("fell"))
             .groupBy(*k, "month").agg(F.max_by("closed", "hour").alias("closed"), F.sum("fell").alias("drops"))
             .withColumn("issued", F.lit(0).cast("long")))
    booked = (issues.where(utc_day(F.col("issued_at")) < F.lit(end)).dropDuplicates(["issue_id"])
              .groupBy(*k, F.trunc(utc_day(F.col("issued_at")), "month").alias("month"))
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("issued"))
              .select(*k, "month", F.lit(None).cast("long").alias("closed"), F.lit(0).cast("long").alias("drops"), "issued"))
    months = stock.unionByName(booked).groupBy(*k, "month").agg(
        F.max("closed").alias("closed"), F.sum("drops").alias("drops"), F.sum("issued").alias("issued"))
    by_month = Window.partitionBy(*k).orderBy("month")
    carried = (months.withColumn("closing", F.last("closed", ignorenulls=True).over(by_month))
               .withColumn("opening", F.lag("closing").over(by_month))
               .withColumn("until", F.coalesce(F.lead("month").over(by_month), F.lit(end))))
    # Months without a version or an issue only carry the stock on; before the first version there are none.
    resting = F.when(F.col("closing").isNull(), F.array("month")).otherwise(
        F.sequence("month", F.add_months("until", -1), F.expr("interval 1 month")))
    rows = carried.select(*k, "opening", "closing", "drops", "issued", F.posexplode(resting).alias("later", "month"))
    first = F.col("later") == 0
    opening = F.when(first, F.col("opening")).otherwise(F.col("closing"))
    issued = F.when(first, F.col("issued")).otherwise(F.lit(0))
    return rows.select(*k, F.date_format("month", "yyyy-MM").alias("month"), opening.cast("int").alias("opening_quantity"),
                       F.col("closing").cast("int").alias("closing_quantity"),
                       F.when(first, F.col("drops")).otherwise(F.lit(0)).alias("stock_drops"),
                       issued.alias("issued_quantity"), (F.col("closing") - opening + issued).alias("other_movement"))
