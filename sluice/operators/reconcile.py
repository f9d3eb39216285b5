"""Table diff by key: missing keys and cells that differ beyond a tolerance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.stored import store_counted

FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
# Differences that an error message spells out; all of them are stored.
SHOWN_DIFFERENCES = 20


class ReconcileError(AssertionError):
    """Two result tables that should agree do not."""


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str],
              atol: float = 1e-6, rtol: float = 1e-5) -> DataFrame:
    """Rows ``(key..., column, left_value, right_value, issue)``; empty when they agree.

    Columns are aligned by name and compared after casting both sides to the left's
    type. Keys match null-safely. ``issue`` is 'missing_left', 'missing_right' or
    'differs'; fractional numbers differ when ``|a - b| > atol + rtol * |b|``, whole numbers
    and other values when they are unequal.
    """
    keys = list(keys)
    values = [c for c in left.columns if c not in keys]
    ltypes = dict(left.dtypes)
    lsel = left.select(*keys, *[F.col(c).alias(f"__l_{c}") for c in values],
                       F.lit(True).alias("__l"))
    rsel = right.select(*[F.col(k).cast(ltypes[k]).alias(k) for k in keys],
                        *[F.col(c).cast(ltypes[c]).alias(f"__r_{c}") for c in values],
                        F.lit(True).alias("__r"))
    cond = None
    for k in keys:
        term = lsel[k].eqNullSafe(rsel[k])
        cond = term if cond is None else cond & term
    joined = lsel.join(rsel, cond, "full_outer")
    key_cols = [F.coalesce(lsel[k], rsel[k]).alias(k) for k in keys]
    field_types = {f.name: f.dataType for f in left.schema.fields}
    cells = []
    for c in values:
        a, b = F.col(f"__l_{c}"), F.col(f"__r_{c}")
        if isinstance(field_types[c], FRACTIONAL):
            bad = (F.abs(a.cast("double") - b.cast("double"))
                   > F.lit(atol) + F.lit(rtol) * F.abs(b.cast("double")))
            bad = bad | (a.isNull() != b.isNull())
        else:
            bad = ~a.eqNullSafe(b)
        cells.append(F.when(bad, F.struct(F.lit(c).alias("column"),
                                          a.cast("string").alias("left_value"),
                                          b.cast("string").alias("right_value"))))
    missing = (F.when(F.col("__l").isNull(), F.lit("missing_left"))
               .when(F.col("__r").isNull(), F.lit("missing_right")))
    out = joined.select(*key_cols, missing.alias("__missing"),
                        F.array_compact(F.array(*cells)).alias("__cells"))
    miss = out.where(F.col("__missing").isNotNull()).select(
        *keys, F.lit(None).cast("string").alias("column"),
        F.lit(None).cast("string").alias("left_value"),
        F.lit(None).cast("string").alias("right_value"), F.col("__missing").alias("issue"))
    diff = (out.where(F.col("__missing").isNull())
            .select(*keys, F.explode("__cells").alias("e"))
            .select(*keys, "e.column", "e.left_value", "e.right_value",
                    F.lit("differs").alias("issue")))
    return miss.unionByName(diff)


def assert_agree(left: DataFrame, right: DataFrame, keys: Sequence[str], **tol) -> None:
    """Raise :class:`ReconcileError` unless the tables agree.

    All differing keys and cells are stored; the error names their number, their place and the
    first few.
    """
    diffs, count = store_counted(reconcile(left, right, keys, **tol), "differences")
    if count:
        place = diffs.inputFiles()[0].rsplit("/", 1)[0]
        first = "; ".join(str(r.asDict()) for r in diffs.take(SHOWN_DIFFERENCES))
        raise ReconcileError(f"results disagree in {count} places, listed in {place}: {first}")
