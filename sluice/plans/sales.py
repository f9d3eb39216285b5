"""Sales-cleaning jobs over the raw ``shop_orders`` text and the ``region_managers`` lookup.

The cleaning recipe parses the text, fills quantity, price and discount by category
median and then by the overall median, fills a missing region with ``Unknown`` and a
missing date with the median date, caps quantity and price at the interquartile fences,
floors prices at zero, computes discounted amounts, attaches each region's manager and
flags orders above one million. Each function below returns the rows one step or report
of that recipe produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import aggregate as agg
from sluice.operators import clean, gates, profile
from sluice.operators.join import join_audit, lookup_left_join
from sluice.session import new_run_dir
from sluice.sources.tables import read_table
from sluice.sources.stored import store

HIGH_VALUE = 1_000_000
CLEAN_COLUMNS = ["order_id", "order_date", "region", "category", "quantity", "unit_price",
                 "discount", "amount", "manager", "flag"]


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_managers").select("region", "manager")


def typed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.normalize_types(orders(spark, tables_dir))


def flag_high_value_rows(df: DataFrame, threshold: float = HIGH_VALUE) -> DataFrame:
    """``flag = 'high_value'`` where amount exceeds ``threshold`` (strictly), else NULL."""
    return df.withColumn("flag", F.when(F.col("amount") > F.lit(threshold),
                                        F.lit("high_value")))


def clean_orders(raw: DataFrame, manager_table: DataFrame) -> DataFrame:
    """The full cleaning recipe, one output row per raw order row.

    Parse; fill quantity, price and discount by category median, then by the filled
    column's median; fill region with 'Unknown' and the date with the median date; clip
    quantity and price to their interquartile fences and floor prices at zero; compute the
    discounted amount; attach the manager; flag large orders. The statistics are gathered
    in one scan and applied in a second.
    """
    typed = clean.normalize_types(raw)
    by_group, overall = clean.cleaning_statistics(typed)
    out = clean.net_amount(clean.apply_cleaning(typed, by_group, overall))
    out = lookup_left_join(out, manager_table, "region")
    out = flag_high_value_rows(out)
    return out.select(*CLEAN_COLUMNS)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_orders(orders(spark, tables_dir), managers(spark, tables_dir))


# ---- single steps -------------------------------------------------------------------

def normalize_types(spark, tables_dir):
    return typed_orders(spark, tables_dir).select(
        "order_id", "order_date", "region", "category", "quantity", "unit_price", "discount",
        "ingested_at")


def null_counts(spark, tables_dir):
    return profile.null_counts(orders(spark, tables_dir))


def table_shape(spark, tables_dir):
    return profile.table_shape(orders(spark, tables_dir))


def describe_numeric(spark, tables_dir):
    return profile.describe_numeric(typed_orders(spark, tables_dir), list(clean.ORDER_NUMBERS))


def impute_group_median(spark, tables_dir):
    out = clean.impute_group_median(typed_orders(spark, tables_dir), clean.ORDER_NUMBERS)
    return out.select("order_id", "category", "quantity", "unit_price", "discount")


def impute_group_median_strict(spark, tables_dir):
    out = clean.impute_group_median(typed_orders(spark, tables_dir), ["unit_price"],
                                    fallback=False)
    return out.select("order_id", "category", "unit_price")


def fill_unknown_region(spark, tables_dir):
    return clean.fill_constant(orders(spark, tables_dir), "region", "Unknown").select(
        "order_id", "region")


def impute_median_date(spark, tables_dir):
    out = clean.impute_median_timestamp(typed_orders(spark, tables_dir), "order_date")
    return out.select("order_id", "order_date")


def clean_price(spark, tables_dir):
    out = clean.clean_price(typed_orders(spark, tables_dir))
    return out.select("order_id", "category", "unit_price")


def winsorize(spark, tables_dir):
    return clean.winsorize(typed_orders(spark, tables_dir), ["quantity"]).select(
        "order_id", "quantity")


def winsorize_approx(spark, tables_dir):
    out = clean.winsorize(typed_orders(spark, tables_dir), ["quantity"], approximate=True)
    return out.select("order_id", "quantity")


def handle_outliers(spark, tables_dir):
    return clean.impute_and_cap(typed_orders(spark, tables_dir)).select(
        "order_id", "category", "quantity", "unit_price", "discount")


def remove_outliers(spark, tables_dir):
    out = clean.impute_and_cap(typed_orders(spark, tables_dir))
    return out.withColumn("quantity", F.rint(F.col("quantity")).cast("bigint")).select(
        "order_id", "quantity", "unit_price", "discount")


def net_amount(spark, tables_dir):
    return clean.net_amount(typed_orders(spark, tables_dir)).select("order_id", "amount")


def gross_amount(spark, tables_dir):
    return clean.gross_amount(typed_orders(spark, tables_dir)).select("order_id", "amount")


# ---- reports over cleaned rows -------------------------------------------------------

def category_summary(spark, tables_dir):
    return agg.category_summary(cleaned(spark, tables_dir))


def category_summary_approx(spark, tables_dir):
    return agg.category_summary(cleaned(spark, tables_dir), approximate=True)


def sales_pivot(spark, tables_dir):
    rows = cleaned(spark, tables_dir).where(F.col("category").isNotNull())
    return agg.pivot_totals(rows, "region", "category", "amount")


def lookup_left_join_query(spark, tables_dir):
    filled = clean.fill_constant(orders(spark, tables_dir), "region", "Unknown")
    out = lookup_left_join(filled.select("order_id", "region"), managers(spark, tables_dir),
                           "region")
    return out.select("order_id", "region", "manager")


def join_audit_query(spark, tables_dir):
    filled = clean.fill_constant(orders(spark, tables_dir), "region", "Unknown")
    return join_audit(filled.select("order_id", "region"), managers(spark, tables_dir),
                      "region", "manager")


def audit_columns() -> list:
    """Aggregate columns of one cleaning-audit row: missing region plus price cells, and
    the largest price and quantity."""
    return [(F.count_if(F.col("region").isNull()) + F.count_if(F.col("unit_price").isNull()))
            .alias("__audit_missing"),
            F.max("unit_price").alias("__audit_max_price"),
            F.max("quantity").alias("__audit_max_quantity")]


def audit_row_from(wide: DataFrame, stage: str) -> DataFrame:
    """One audit row named ``stage`` from a row holding :func:`audit_columns`."""
    return wide.select(F.lit(stage).alias("stage"),
                       F.col("__audit_missing").cast("bigint").alias("missing"),
                       F.col("__audit_max_price").alias("max_price"),
                       F.col("__audit_max_quantity").alias("max_quantity"))


def _audit_row(df: DataFrame, stage: str) -> DataFrame:
    return audit_row_from(df.agg(*audit_columns()), stage)


def cleaning_audit_of(typed: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Before and after: missing region plus price cells, largest price and quantity."""
    return _audit_row(typed, "before").unionByName(_audit_row(clean_rows, "after"))


def cleaning_audit(spark, tables_dir):
    return cleaning_audit_of(typed_orders(spark, tables_dir), cleaned(spark, tables_dir))


def scale_subset(spark, tables_dir, region: str = "Harborview", factor: float = 1.1):
    rows = cleaned(spark, tables_dir).where(F.col("region") == F.lit(region))
    return rows.select("order_id", "amount",
                       (F.col("amount") * F.lit(factor)).alias("scaled_amount"))


def flag_high_value(spark, tables_dir):
    return cleaned(spark, tables_dir).select("order_id", "amount", "flag")


def quality_gate(spark, tables_dir):
    return gates.quality_gate(cleaned(spark, tables_dir))


def require_columns_query(spark, tables_dir):
    from sluice.plans.churn import CHURN_COLUMNS
    from sluice.plans.report import REPORT_COLUMNS
    subs = read_table(spark, tables_dir, "subscribers")
    return gates.missing_columns_table(spark, [
        ("sales_report", orders(spark, tables_dir), REPORT_COLUMNS),
        ("churn_study", subs, CHURN_COLUMNS)])


# ---- the whole job ---------------------------------------------------------------------

def clean_sales_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Run the whole cleaning job and return ``(cleaned_rows, reports)``.

    The raw rows are profiled, the cleaned table is materialised once in shared storage,
    the lookup and quality gates run over it, and the audit, category summary and
    region-by-category table are written under ``out_dir`` as Parquet.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_sales")
    raw = orders(spark, tables_dir)
    fields = raw.schema.fields
    typed = clean.normalize_types(raw)
    # One scan of the raw rows gives the row count, the missing counts of the raw text
    # and the audit of the typed rows before cleaning; it is stored as one row.
    raw_copies = [F.col(f"`{f.name}`").alias(f"__raw_{i}") for i, f in enumerate(fields)]
    wide = store(clean.normalize_types(raw.select("*", *raw_copies)).agg(
        F.count(F.lit(1)).alias("__rows"),
        *profile.missing_count_columns(fields, columns=[F.col(f"__raw_{i}")
                                                        for i in range(len(fields))]),
        *audit_columns()), "raw-profile")
    reports = {
        "shape": profile.shape_of(spark, raw.schema, wide.first()["__rows"]),
        "null_counts": profile.null_counts_from(wide, fields),
        "describe": profile.describe_numeric(typed, list(clean.ORDER_NUMBERS)),
    }
    dim = managers(spark, tables_dir)
    filled = clean.fill_constant(raw, "region", "Unknown").select("order_id", "region")
    reports["join_audit"] = join_audit(filled, dim, "region", "manager")
    rows = store(clean_orders(raw, dim), "cleaned")
    reports["quality"] = gates.quality_gate(rows)
    reports["cleaning_audit"] = audit_row_from(wide, "before").unionByName(
        _audit_row(rows, "after"))
    with_cat = rows.where(F.col("category").isNotNull())
    reports["category_summary"] = agg.category_summary(rows)
    reports["sales_pivot"] = agg.pivot_totals(with_cat, "region", "category", "amount")
    write_reports(reports, out_dir)
    return rows, reports


def write_reports(reports: dict, out_dir: str) -> None:
    """Write each report as Parquet under ``out_dir``; independent writes are submitted
    together so small report jobs share the executors instead of queueing."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=min(len(reports), 4) or 1) as pool:
        done = [pool.submit(table.write.mode("overwrite").parquet, f"{out_dir}/{name}")
                for name, table in reports.items()]
        for f in done:
            f.result()


def clean_sales(spark, tables_dir):
    rows, _ = clean_sales_job(spark, tables_dir)
    return rows



# ---- reference SQL (DuckDB dialect) over the same tables, for checking the jobs above --

_WS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}")


def _num_sql(c: str) -> str:
    s = f"regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST({s} AS DOUBLE) END")


def _token_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE {c} END"


TYPED_ORDERS_CTE = f"""typed AS (
  SELECT order_id,
    CASE WHEN regexp_matches(order_date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
         THEN try_strptime(order_date, '%Y-%m-%d') END AS order_date,
    {_token_sql('region')} AS region, {_token_sql('category')} AS category,
    {_num_sql('quantity')} AS quantity, {_num_sql('unit_price')} AS unit_price,
    {_num_sql('discount')} AS discount, ingested_at
  FROM shop_orders)"""

NORMALIZE_TYPES_REFERENCE_SQL = f"WITH {TYPED_ORDERS_CTE} SELECT * FROM typed"

NULL_COUNTS_REFERENCE_SQL = """
SELECT column_name, missing FROM (VALUES
 (1, 'order_id', (SELECT count(*) FROM shop_orders WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'null'))),
 (2, 'order_date', (SELECT count(*) FROM shop_orders WHERE order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'null'))),
 (3, 'region', (SELECT count(*) FROM shop_orders WHERE region IS NULL OR region IN ('', 'NA', 'N/A', 'null'))),
 (4, 'category', (SELECT count(*) FROM shop_orders WHERE category IS NULL OR category IN ('', 'NA', 'N/A', 'null'))),
 (5, 'quantity', (SELECT count(*) FROM shop_orders WHERE quantity IS NULL OR quantity IN ('', 'NA', 'N/A', 'null'))),
 (6, 'unit_price', (SELECT count(*) FROM shop_orders WHERE unit_price IS NULL OR unit_price IN ('', 'NA', 'N/A', 'null'))),
 (7, 'discount', (SELECT count(*) FROM shop_orders WHERE discount IS NULL OR discount IN ('', 'NA', 'N/A', 'null'))),
 (8, 'ingested_at', (SELECT count(*) FROM shop_orders WHERE ingested_at IS NULL))
) AS t(pos, column_name, missing) ORDER BY pos
"""

NET_AMOUNT_REFERENCE_SQL = (f"WITH {TYPED_ORDERS_CTE} SELECT order_id, "
                            "round_even(quantity * unit_price * (1 - discount), 0) AS amount "
                            "FROM typed")

GROSS_AMOUNT_REFERENCE_SQL = (f"WITH {TYPED_ORDERS_CTE} SELECT order_id, "
                              "quantity * unit_price AS amount FROM typed")

FILL_UNKNOWN_REGION_REFERENCE_SQL = """
SELECT order_id, CASE WHEN region IS NULL OR region IN ('', 'NA', 'N/A', 'null')
                      THEN 'Unknown' ELSE region END AS region
FROM shop_orders
"""

IMPUTE_GROUP_MEDIAN_STRICT_REFERENCE_SQL = f"""
WITH {TYPED_ORDERS_CTE},
m AS (SELECT category, median(unit_price) AS mp FROM typed
      WHERE category IS NOT NULL GROUP BY category)
SELECT t.order_id, t.category, coalesce(t.unit_price, m.mp) AS unit_price
FROM typed t LEFT JOIN m ON t.category = m.category
"""

IMPUTED_CTE = f"""{TYPED_ORDERS_CTE},
gm AS (SELECT category, median(quantity) AS mq, median(unit_price) AS mp,
              median(discount) AS md
       FROM typed WHERE category IS NOT NULL GROUP BY category),
g AS (SELECT t.order_id, t.order_date, t.region, t.category, t.ingested_at,
             coalesce(t.quantity, gm.mq) AS quantity, coalesce(t.unit_price, gm.mp) AS unit_price,
             coalesce(t.discount, gm.md) AS discount
      FROM typed t LEFT JOIN gm ON t.category = gm.category),
om AS (SELECT median(quantity) AS mq, median(unit_price) AS mp, median(discount) AS md FROM g),
imputed AS (SELECT g.order_id, g.order_date, g.region, g.category, g.ingested_at,
                   coalesce(g.quantity, om.mq) AS quantity,
                   coalesce(g.unit_price, om.mp) AS unit_price,
                   coalesce(g.discount, om.md) AS discount
            FROM g, om)"""

IMPUTE_GROUP_MEDIAN_REFERENCE_SQL = (f"WITH {IMPUTED_CTE} SELECT order_id, category, quantity, "
                                     "unit_price, discount FROM imputed")

WINSORIZE_REFERENCE_SQL = f"""
WITH {TYPED_ORDERS_CTE},
f AS (SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
      FROM typed)
SELECT order_id, CASE WHEN quantity IS NULL THEN NULL
                      WHEN quantity < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
                      WHEN quantity > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
                      ELSE quantity END AS quantity
FROM typed, f
"""

IMPUTE_MEDIAN_DATE_REFERENCE_SQL = f"""
WITH {TYPED_ORDERS_CTE},
m AS (SELECT make_timestamp(CAST(quantile_cont(epoch_us(order_date), 0.5) AS BIGINT)) AS md
      FROM typed)
SELECT order_id, coalesce(order_date, md) AS order_date FROM typed, m
"""

DESCRIBE_NUMERIC_REFERENCE_SQL = f"""
WITH {TYPED_ORDERS_CTE},
l AS (SELECT 1 AS pos, 'quantity' AS column_name, quantity AS v FROM typed
      UNION ALL SELECT 2, 'unit_price', unit_price FROM typed
      UNION ALL SELECT 3, 'discount', discount FROM typed)
SELECT column_name, CAST(count(v) AS BIGINT) AS cnt, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY pos, column_name ORDER BY pos
"""

LOOKUP_LEFT_JOIN_REFERENCE_SQL = """
SELECT o.order_id, o.region, m.manager
FROM (SELECT order_id, CASE WHEN region IS NULL OR region IN ('', 'NA', 'N/A', 'null')
                            THEN 'Unknown' ELSE region END AS region FROM shop_orders) o
LEFT JOIN region_managers m ON o.region = m.region
"""

CLEANED_CTE = f"""{IMPUTED_CTE},
dm AS (SELECT make_timestamp(CAST(quantile_cont(epoch_us(order_date), 0.5) AS BIGINT)) AS md
       FROM imputed),
fe AS (SELECT quantile_cont(quantity, 0.25) AS a1, quantile_cont(quantity, 0.75) AS a3,
              quantile_cont(unit_price, 0.25) AS b1, quantile_cont(unit_price, 0.75) AS b3
       FROM imputed),
capped AS (
  SELECT i.order_id, coalesce(i.order_date, dm.md) AS order_date,
         coalesce(i.region, 'Unknown') AS region, i.category,
         CASE WHEN i.quantity < a1 - 1.5 * (a3 - a1) THEN a1 - 1.5 * (a3 - a1)
              WHEN i.quantity > a3 + 1.5 * (a3 - a1) THEN a3 + 1.5 * (a3 - a1)
              ELSE i.quantity END AS quantity,
         greatest(CASE WHEN i.unit_price < b1 - 1.5 * (b3 - b1) THEN b1 - 1.5 * (b3 - b1)
                       WHEN i.unit_price > b3 + 1.5 * (b3 - b1) THEN b3 + 1.5 * (b3 - b1)
                       ELSE i.unit_price END, 0.0) AS unit_price,
         i.discount
  FROM imputed i, dm, fe),
cleaned AS (
  SELECT c.order_id, c.order_date, c.region, c.category, c.quantity, c.unit_price,
         c.discount, round_even(c.quantity * c.unit_price * (1 - c.discount), 0) AS amount,
         m.manager,
         CASE WHEN round_even(c.quantity * c.unit_price * (1 - c.discount), 0) > 1000000
              THEN 'high_value' END AS flag
  FROM capped c LEFT JOIN region_managers m ON c.region = m.region)"""

CLEAN_SALES_REFERENCE_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

CATEGORY_SUMMARY_REFERENCE_SQL = f"""
WITH {CLEANED_CTE}
SELECT category, CAST(count(*) AS BIGINT) AS cnt, round_even(avg(amount), 1) AS avg_amount,
       round_even(median(amount), 1) AS median_amount,
       round_even(sum(amount), 1) AS total_amount
FROM cleaned WHERE category IS NOT NULL GROUP BY category ORDER BY total_amount DESC
"""

SALES_PIVOT_REFERENCE_SQL = f"""
WITH {CLEANED_CTE},
c AS (SELECT * FROM cleaned WHERE category IS NOT NULL),
r AS (SELECT DISTINCT region FROM c), k AS (SELECT DISTINCT category FROM c)
SELECT r.region, k.category, coalesce(sum(c.amount), 0.0) AS total_amount
FROM r CROSS JOIN k LEFT JOIN c ON c.region = r.region AND c.category = k.category
GROUP BY r.region, k.category
"""

CLEANING_AUDIT_REFERENCE_SQL = f"""
WITH {CLEANED_CTE}
SELECT 'before' AS stage,
       CAST(count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE unit_price IS NULL)
            AS BIGINT) AS missing,
       max(unit_price) AS max_price, max(quantity) AS max_quantity FROM typed
UNION ALL
SELECT 'after',
       CAST(count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE unit_price IS NULL)
            AS BIGINT), max(unit_price), max(quantity) FROM cleaned
"""

SCALE_SUBSET_REFERENCE_SQL = (f"WITH {CLEANED_CTE} SELECT order_id, amount, amount * 1.1 AS "
                              "scaled_amount FROM cleaned WHERE region = 'Harborview'")

FLAG_HIGH_VALUE_REFERENCE_SQL = f"WITH {CLEANED_CTE} SELECT order_id, amount, flag FROM cleaned"

QUALITY_GATE_REFERENCE_SQL = f"""
WITH {CLEANED_CTE}
SELECT CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_region,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS negative_price,
       count(*) FILTER (WHERE region IS NULL OR unit_price IS NULL OR unit_price < 0) = 0
         AS passed
FROM cleaned
"""

JOIN_AUDIT_REFERENCE_SQL = f"""
WITH j AS ({LOOKUP_LEFT_JOIN_REFERENCE_SQL})
SELECT (SELECT CAST(count(*) AS BIGINT) FROM shop_orders) AS rows_before,
       (SELECT CAST(count(*) AS BIGINT) FROM j) AS rows_after,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT region FROM region_managers
                                             GROUP BY region HAVING count(*) > 1))
         AS duplicate_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM j WHERE manager IS NULL) AS unmatched
"""
