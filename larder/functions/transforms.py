"""Expressions written by tenants: only listed syntax and functions over one row's own fields may run.

A tenant's registry entry becomes part of the projection that all tenants'
rows go through.  So an expression must not call into the JVM, read data, see
other rows, produce more or fewer rows, or be able to stop the job.  The parsed
expression tree is held against lists of what is allowed; all else is refused,
whatever it is and however it is written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Functions that look at one row, have no effect of their own and give null for values they can't handle.
FUNCTIONS = frozenset("""
    abs add_months ascii between bigint bit_length boolean bround btrim cast ceil ceiling char_length character_length
    coalesce concat concat_ws contains date date_add date_diff date_from_unix_date date_part date_sub datediff datepart
    day dayofmonth dayofweek dayofyear decimal double elt endswith equal_null extract find_in_set float floor greatest
    hour if ifnull initcap instr int isnan isnotnull isnull last_day lcase least left len length levenshtein locate
    lower ltrim make_date md5 minute mod month months_between nanvl negative nullif nullifzero nvl nvl2 octet_length
    overlay pmod position positive power quarter replace reverse right round rtrim second sha1 sha2 sign smallint sqrt
    startswith string substr substring substring_index timestamp timestamp_micros timestamp_millis timestamp_seconds
    tinyint translate trim try_add try_divide try_mod try_multiply try_subtract ucase unix_date unix_micros unix_millis
    unix_seconds upper weekday weekofyear year zeroifnull
""".split())

# Functions and operators with a pattern, format, zone, place or width that stops the job if it is wrong:
# all arguments but the first must be constants, which a trial run covers.
CONSTANT_FUNCTIONS = frozenset("""
    date_format date_trunc from_unixtime from_utc_timestamp get_json_object ilike like lpad regexp regexp_count
    regexp_extract regexp_instr regexp_like regexp_replace regexp_substr rlike rpad split split_part to_date to_timestamp
    to_unix_timestamp to_utc_timestamp trunc try_to_date try_to_number try_to_timestamp unix_timestamp
""".split())
CONSTANT_SYNTAX = frozenset(["ILike", "Like", "RLike", "UnresolvedExtractValue"])

# Spark's names for literals, columns, casts, operators and functions with a syntax of their own.
SYNTAX = frozenset("""
    Add And BitwiseAnd BitwiseNot BitwiseOr BitwiseXor CaseWhen Cast Concat Divide EqualNullSafe EqualTo GreaterThan
    GreaterThanOrEqual In IntegralDivide IsNotNull IsNull LessThan LessThanOrEqual Literal Multiply Not Or Overlay
    Remainder ShiftLeft ShiftRight ShiftRightUnsigned StringLocate StringTrim StringTrimBoth StringTrimLeft
    StringTrimRight Substring Subtract UnaryMinus UnaryPositive UnresolvedAttribute
""".split())

# Widest text that may be padded to.
WIDEST = 1000

# Values that a trial run puts into every field.
_TRIALS = ("NULL", "''", "'12'", "'-7.5'", "'some text'", "'2026-01-31T23:59:59'")
_ANALYSIS = RLock()
_known: dict[tuple[str, str], str | None] = {}


@contextmanager
def lenient_sql(spark: SparkSession) -> Iterator[None]:
    """Analyse expressions with non-ANSI rules, so failures give null per row.

    Spark fixes a cast's error behaviour when the expression is analysed, so a
    projection built inside this block keeps null-on-failure semantics after
    the setting is restored.  The setting belongs to the whole session: blocks
    on several threads wait for each other, and callers that run jobs on
    threads build their frames before they start them.
    """
    with _ANALYSIS:
        old = spark.conf.get("spark.sql.ansi.enabled")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        try:
            yield
        finally:
            spark.conf.set("spark.sql.ansi.enabled", old)


def refusal(spark: SparkSession, transform: str, schema: T.StructType) -> str | None:
    """Why ``transform`` may not run over rows of ``schema``; None if it may.

    An allowed expression gives text or a number, date or the like, never an
    array or record.  It is also tried on a few made-up values, so a constant
    that no value could go with, such as a broken pattern, is found here.
    """
    try:
        tree = spark._jsparkSession.sessionState().sqlParser().parseExpression(transform)
        if problem := _problem(tree, {name.lower() for name in schema.fieldNames()}):
            return problem
        fields = ", ".join(f"try_cast(x AS {f.dataType.simpleString()}) AS `{f.name.replace('`', '``')}`" for f in schema)
        with lenient_sql(spark):
            tried = spark.sql(f"SELECT {fields} FROM VALUES {', '.join(f'({v})' for v in _TRIALS)} AS t(x)").select(F.expr(transform).alias("v"))
            if tried.schema["v"].dataType.typeName() in ("array", "map", "struct", "variant", "void"):
                return f"it gives no single value but {tried.schema['v'].dataType.simpleString()}"
            tried.select(F.col("v").cast("string")).collect()
    except PySparkException as e:
        return f"it is not valid: {e.getCondition() or e}"
    except Exception as e:  # The parser's own errors arrive as plain Java errors.
        if type(e).__module__.partition(".")[0] != "py4j":
            raise
        return "it can't be read as an expression"
    return None


def allowed(spark: SparkSession, transform: str, schema: T.StructType) -> bool:
    """Whether ``transform`` may run; the reason is logged if not.  Tenants share many expressions, so answers are kept."""
    case = (transform, schema.json())
    if case not in _known:
        _known[case] = refusal(spark, transform, schema)
    problem = _known[case]
    if problem:
        log.warning("transform %r is refused: %s", transform, problem)
    return problem is None


def _children(node) -> list:
    found = node.children()
    return [found.apply(i) for i in range(found.size())]


def _problem(node, fields: set[str]) -> str | None:
    """The first thing in a parsed expression that is not allowed."""
    kind = node.getClass().getSimpleName()
    children = _children(node)
    constant = kind in CONSTANT_SYNTAX
    if kind == "UnresolvedFunction":
        name = node.nameParts().mkString(".").lower()
        constant = name in CONSTANT_FUNCTIONS
        if not constant and name not in FUNCTIONS:
            return f"function {name} is not allowed"
        if node.isDistinct() or node.filter().isDefined() or node.ignoreNulls() or node.orderingWithinGroup().nonEmpty():
            return f"{name} is used like an aggregate"
    elif kind == "UnresolvedAttribute":
        name = node.nameParts().mkString(".").lower()
        if name not in fields:
            return f"{name} is no field of the source"
    elif not constant and kind not in SYNTAX:
        return f"{kind} is not allowed"
    if constant:
        for child in children[1:]:
            if child.getClass().getSimpleName() != "Literal":
                return "a pattern, format, place or width is not constant"
    if kind == "UnresolvedFunction" and name in ("lpad", "rpad"):
        width = children[1].value() if len(children) > 1 else None
        if not isinstance(width, int) or width > WIDEST:
            return f"{name} needs a whole number up to {WIDEST} as width"
    return next((p for p in (_problem(c, fields) for c in children) if p), None)
