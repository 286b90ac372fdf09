"""Assistant retrieval over the Gold tables for a log of questions.

Questions are routed by keywords to Gold datasets.  Evidence is counted from
Gold rows reduced to one row per (tenant, region, country) and rolled up to
region and tenant, so each question joins to one pre-aggregated row per
dataset instead of to the rows themselves.  Context text is rendered once per
(tenant, scope, dataset) and joined to the questions that share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.health import RISK_STATUSES

# Keyword lists of each routed dataset, in evaluation order; matching is by
# substring of the lower-cased question.
ROUTES = (
    ("stock_risk", ("risk", "stock out", "stockout", "critical", "run out", "shortage", "empty", "zero", "days")),
    ("overstocked", ("overstock", "excess", "too much", "surplus", "holding")),
    ("regional", ("europe", "european", "region", "country", "countries", "germany", "uk", "france", "spain",
                  "italy")),
)
FALLBACK_DATASET = "inventory"


def route_questions(questions: DataFrame) -> DataFrame:
    """One row per question and routed dataset; no match (or no text) routes to inventory."""
    text = F.lower(F.coalesce(F.col("question"), F.lit("")))
    hits = []
    for dataset, words in ROUTES:
        cond = None
        for w in words:
            c = text.contains(w)
            cond = c if cond is None else (cond | c)
        hits.append(F.when(cond, F.lit(dataset)))
    routed = F.array_compact(F.array(*hits))
    datasets = F.when(F.size(routed) > 0, routed).otherwise(F.array(F.lit(FALLBACK_DATASET)))
    return questions.select("question_id", "tenant_id", "scope", F.explode(datasets).alias("dataset"))


def scope_parts(scope: Column) -> tuple[Column, Column]:
    """(region, country) named by a scope '<region>' or '<region>/<country>'."""
    region = F.when(scope.isNotNull(), F.split(scope, "/", 2).getItem(0))
    country = F.when(scope.contains("/"), F.split(scope, "/", 2).getItem(1))
    return region, country


def _scope(*places: str | Column) -> Column:
    """Key of a scope: how many places it names, and which; names may be empty."""
    named = [F.col(p) if isinstance(p, str) else p for p in places] + [F.lit("")] * (2 - len(places))
    return F.struct(F.lit(len(places)).alias("places"), *[n.alias(a) for n, a in zip(named, ("region", "country"))])


def evidence_cells(health: DataFrame, summary: DataFrame) -> DataFrame:
    """Row counts of each evidence set per tenant, region and country, with region and tenant totals."""
    place = ["tenant_id", F.lower("_region").alias("r"), F.lower("_country").alias("c")]
    status = F.col("stock_status")
    positions = health.groupBy(*place).agg(
        F.count(F.lit(1)).alias("n_health"), F.count_if(status.isin(*RISK_STATUSES)).alias("n_risk"),
        F.count_if(status == "OVERSTOCKED").alias("n_over"), F.lit(0).cast("long").alias("n_regional"))
    none = [F.lit(0).cast("long").alias(n) for n in ("n_health", "n_risk", "n_over")]
    groups = summary.groupBy(*place).agg(F.count(F.lit(1)).alias("n_regional")).select("tenant_id", "r", "c", *none, "n_regional")
    cells = positions.unionByName(groups)
    measures = [F.sum(F.coalesce(F.col(n), F.lit(0))).alias(n) for n in ("n_health", "n_risk", "n_over", "n_regional")]
    rolled = cells.rollup("tenant_id", "r", "c").agg(*measures, F.grouping_id().alias("_g"))
    key = F.when(F.col("_g") == 3, _scope()).when(F.col("_g") == 1, _scope("r")).when(F.col("_g") == 0, _scope("r", "c"))
    usable = F.col("tenant_id").isNotNull() & ~((F.col("_g") == 1) & F.col("r").isNull()) \
        & ~((F.col("_g") == 0) & (F.col("r").isNull() | F.col("c").isNull()))
    return rolled.where(usable & (F.col("_g") != 7)).select("tenant_id", key.alias("scope_key"),
                                                             "n_health", "n_risk", "n_over", "n_regional")


def scope_key(scope: Column) -> Column:
    region, country = scope_parts(scope)
    return (F.when(scope.isNull(), _scope()).when(country.isNotNull(), _scope(region, country))
            .otherwise(_scope(region)))


def question_evidence(routed: DataFrame, cells: DataFrame) -> DataFrame:
    """Evidence size per routed question, with fallbacks for empty risk or overstock sets."""
    q = routed.withColumn("scope_key", scope_key(F.col("scope")))
    joined = q.join(cells, ["tenant_id", "scope_key"], "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_health", "n_risk", "n_over", "n_regional")}
    ds = F.col("dataset")
    primary = (F.when(ds == "stock_risk", n["n_risk"]).when(ds == "overstocked", n["n_over"])
               .when(ds == "regional", n["n_regional"]).otherwise(n["n_health"]))
    fell_back = ds.isin("stock_risk", "overstocked") & (primary == 0)
    table = (F.when(fell_back, F.lit("inventory_health")).when(ds == "stock_risk", F.lit("stock_risk"))
             .when(ds == "regional", F.lit("regional_summary")).otherwise(F.lit("inventory_health")))
    rows = F.when(fell_back, n["n_health"]).otherwise(primary)
    return joined.select("question_id", "dataset", table.alias("evidence_table"), rows.alias("evidence_rows"),
                         fell_back.alias("fell_back"))


def _figures(df: DataFrame, status: str, units: str, coverage: str) -> DataFrame:
    """Records, units and range of coverage per tenant, place and status."""
    return df.groupBy("tenant_id", F.lower("_region").alias("r"), F.lower("_country").alias("c"),
                      F.col(status).alias("status")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(units).cast("long")).alias("units"),
        F.min(coverage).alias("low"), F.max(coverage).alias("high"))


def _evidence_text(health: DataFrame, summary: DataFrame) -> DataFrame:
    """One text per tenant, scope and evidence set: a line for each country and status.

    Every row of a set counts in a line.  There are as many lines as countries
    and statuses, so a text stays short however many positions there are.
    """
    status = F.col("status")
    sets = F.array_compact(F.array(F.lit("inventory"), F.when(status.isin(*RISK_STATUSES), F.lit("stock_risk")),
                                   F.when(status == "OVERSTOCKED", F.lit("overstocked"))))
    parts = (_figures(health, "stock_status", "quantity", "coverage_days").withColumn("evidence", F.explode(sets))
             .unionByName(_figures(summary, "region_stock_status", "total_quantity", "min_coverage_days")
                          .withColumn("evidence", F.lit("regional"))))
    scopes = F.array_compact(F.array(_scope(), F.when(F.col("r").isNotNull(), _scope("r")), F.when(
        F.col("r").isNotNull() & F.col("c").isNotNull(), _scope("r", "c"))))
    key = ["tenant_id", "scope_key", "evidence"]
    lines = (parts.withColumn("scope_key", F.explode(scopes)).groupBy(*key, "c", "status")
             .agg(F.sum("n").alias("n"), F.sum("units").alias("units"), F.min("low").alias("low"), F.max("high").alias("high")))

    def days(c: str) -> Column:
        return F.coalesce(F.bround(c, 1).cast("string"), F.lit("unknown"))

    line = F.concat(F.coalesce("c", F.lit("unknown country")), F.lit(", "), F.lower(F.coalesce("status", F.lit("no status"))),
                    F.lit(": "), F.col("n").cast("string"), F.lit(" records, "),
                    F.coalesce(F.col("units").cast("string"), F.lit("unknown")), F.lit(" units, coverage "),
                    days("low"), F.lit(" to "), days("high"), F.lit(" days"))
    return lines.groupBy(*key).agg(F.array_join(F.array_sort(F.collect_list(line)), "\n").alias("_body"))


def question_context(routed: DataFrame, evidence: DataFrame, health: DataFrame, summary: DataFrame) -> DataFrame:
    """Text context per question: a section per routed dataset that sums up all its evidence in scope.

    Texts are made once per (tenant, scope, evidence set) and shared by every
    question asking the same.
    """
    dataset = F.col("dataset")
    asked = (routed.withColumn("scope_key", scope_key(F.col("scope"))).join(evidence, ["question_id", "dataset"])
             .withColumn("evidence", F.when(F.col("fell_back"), F.lit("inventory")).otherwise(dataset)))
    found = asked.join(_evidence_text(health, summary), ["tenant_id", "scope_key", "evidence"], "left")
    text = F.concat(F.lit("# "), dataset, F.lit(": "), F.when(F.col("evidence_rows") == 0, F.lit("nothing in scope")).otherwise(
        F.concat(F.col("evidence_rows").cast("string"), F.lit(" records\n"), F.coalesce("_body", F.lit("")))))
    order = F.array_position(F.array(*[F.lit(name) for name, _ in ROUTES], F.lit(FALLBACK_DATASET)), dataset)
    return found.groupBy("question_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), text.alias("t")))),
                                 lambda x: x["t"]), "\n\n").alias("context"),
        F.count(F.lit(1)).alias("sections"))
