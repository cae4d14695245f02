"""The warehouse models (staging, dimensions, fact, marts) and order reports.

``build_models`` is the nightly job: it reads a warehouse written by the daily
loads, keeps the staging models as views, and writes the dimensions, the fact
(once) and the three marts as tables.  The other jobs compute one model or
report from the warehouse view of the operational tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.config import FRAUD
from orderguard.functions.numbers import conditional_count, conditional_sum, percentage
from orderguard.functions.times import day_bounds
from orderguard.operators import aggregates as agg
from orderguard.operators import marts, reports
from orderguard.operators.classifier import reviewed_orders, score_with_model, train_fraud_model
from orderguard.operators.evaluation import count_changes, detection_quality
from orderguard.operators.rules import score_orders
from orderguard.operators.validation import model_tests
from orderguard.plans.inputs import (
    LOAD_DAY, staged_orders, staged_products, staged_users, tables,
)
from orderguard.session import ensure_utc, run_concurrently, work_dir
from orderguard.sources import warehouse as wh

MODEL_NAMES = ["stg_users", "stg_products", "stg_orders", "dim_users", "dim_products",
               "fact_orders", "mart_total_saved_grand", "mart_fraud_by_product",
               "mart_fraud_analysis"]


def staging_orders(spark: SparkSession, root: str) -> DataFrame:
    return staged_orders(spark, root)


def staging_products(spark: SparkSession, root: str) -> DataFrame:
    return staged_products(spark, root)


def staging_users(spark: SparkSession, root: str) -> DataFrame:
    return staged_users(spark, root)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a model as a table, replacing the previous build, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str, kind: str, out_root: str | None = None) -> DataFrame:
    """Materialise a model: ``view`` registers a temporary view (staging
    models); ``table`` writes it below ``out_root``, rebuilt in full."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table" and out_root:
        return _write_table(df, f"{out_root.rstrip('/')}/{name}")
    raise ValueError(f"unknown materialisation {kind!r} or missing out_root")


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The stored user dimension: a full copy of the staged users."""
    return _write_table(staged_users(spark, root), f"{work_dir(spark, 'models')}/dim_users")


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _write_table(staged_products(spark, root), f"{work_dir(spark, 'models')}/dim_products")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return marts.fact_orders(staged_orders(spark, root), staged_products(spark, root))


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order fact, written once as a table and read back."""
    return _write_table(_fact(spark, root), f"{work_dir(spark, 'models')}/fact_orders")


def savings_summary(spark: SparkSession, root: str) -> DataFrame:
    """How much money did the rules save?  The one-row savings mart."""
    return marts.mart_total_saved_grand(staged_orders(spark, root))


def fraud_by_product(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_fraud_by_product(staged_orders(spark, root), staged_products(spark, root))


def fraud_by_user(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_fraud_analysis(staged_orders(spark, root), staged_users(spark, root))


def fact_with_users(spark: SparkSession, root: str) -> DataFrame:
    return marts.orders_with_users(staged_orders(spark, root), staged_users(spark, root))


def build_models(spark: SparkSession, warehouse_root: str, out_root: str) -> DataFrame:
    """Build the nine models over all warehouse history; rows per model.

    Staging models are temporary views; dimensions, the fact and the marts
    are Parquet tables below ``out_root``, rebuilt in full.  The fact is
    written once and the three marts read the written fact.
    """
    ensure_utc(spark)
    out = out_root.rstrip("/")
    stg = {
        "stg_users": materialize(
            marts.stg_users(wh.read_warehouse(spark, warehouse_root, "users")), "stg_users", "view"),
        "stg_products": materialize(
            marts.stg_products(wh.read_warehouse(spark, warehouse_root, "products")),
            "stg_products", "view"),
        "stg_orders": materialize(
            marts.stg_orders(wh.read_warehouse(spark, warehouse_root, "orders")),
            "stg_orders", "view"),
    }
    # Models of one layer do not depend on each other: build them side by side.
    built = run_concurrently({
        "dim_users": lambda: materialize(stg["stg_users"], "dim_users", "table", out),
        "dim_products": lambda: materialize(stg["stg_products"], "dim_products", "table", out),
        "fact_orders": lambda: materialize(
            marts.fact_orders(stg["stg_orders"], stg["stg_products"]), "fact_orders", "table", out),
    })
    fact = built["fact_orders"]  # written once; the marts read the written fact
    built.update(run_concurrently({
        "mart_total_saved_grand": lambda: materialize(
            marts.mart_total_saved_grand(fact), "mart_total_saved_grand", "table", out),
        "mart_fraud_by_product": lambda: materialize(
            marts.mart_fraud_by_product(fact, built["dim_products"]), "mart_fraud_by_product", "table", out),
        "mart_fraud_analysis": lambda: materialize(
            marts.mart_fraud_analysis(fact, built["dim_users"]), "mart_fraud_analysis", "table",
            out),
    }))
    counts = []
    for name in MODEL_NAMES:
        df = stg.get(name, built.get(name))
        counts.append(df.select(F.lit(name).alias("model_name"),
                                F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _loaded_warehouse(spark: SparkSession, root: str) -> str:
    """Load all days of the tables that the models read into a new warehouse, and return its folder."""
    ensure_utc(spark)
    warehouse_root = work_dir(spark, "warehouse")
    run_concurrently({
        name: (lambda n=name: wh.backfill(tables(spark, root, f"shop_{n}"),
                                          wh.warehouse_path(warehouse_root, n)))
        for name in ("users", "products", "orders")
    })
    return warehouse_root


def built_model_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse from the operational tables, then build the models."""
    counts = build_models(spark, _loaded_warehouse(spark, root), work_dir(spark, "models"))
    rows = counts.collect()  # nine rows, one per model
    return spark.createDataFrame([(r["model_name"], r["row_count"]) for r in rows],
                                 "model_name string, row_count bigint")


def validate_models(models: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Run all tests of built models; one row per test with its number of failures.

    The failing rows of each test are written below ``out_root`` to a table named for the
    test.  Where totals are compared, failures is how far they lie apart.
    """
    spark = next(iter(models.values())).sparkSession
    tests = model_tests(models)

    def run(key: tuple[str, str, str]) -> tuple[str, str, str, int]:
        model, column, test = key
        path = f"{out_root.rstrip('/')}/{test}_{model}_{column}"
        tests[key].write.mode("overwrite").parquet(path)
        failing = spark.read.schema(tests[key].schema).parquet(path)
        if test == "same_total":
            failures = failing.agg(F.sum(F.abs(F.col("model_total") - F.col("expected_total")))).first()[0] or 0
        else:
            failures = failing.count()
        return model, column, test, int(failures)

    rows = run_concurrently({key: (lambda key=key: run(key)) for key in tests})
    return spark.createDataFrame(list(rows.values()), "model_name string, column_name string, test string, failures bigint")


def validated_models(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, build all models and test them."""
    out = work_dir(spark, "models")
    build_models(spark, _loaded_warehouse(spark, root), out)
    models = {name: spark.read.parquet(f"{out}/{name}") for name in MODEL_NAMES if not name.startswith("stg_")}
    return validate_models(models, work_dir(spark, "failing-rows"))


def rebuild_changes(spark: SparkSession, root: str, day: str = LOAD_DAY) -> DataFrame:
    """What changes in each model when a day's orders are loaded, and when nothing is.

    The models are built without the day, with it, and once more.  Staging models are views
    of the warehouse, so their rows are kept as each build left them.
    """
    ensure_utc(spark)
    warehouse_root, out = work_dir(spark, "warehouse"), work_dir(spark, "rebuilt-models")
    orders, target = tables(spark, root, "shop_orders"), wh.warehouse_path(warehouse_root, "orders")
    start, end = day_bounds(day)
    wh.backfill(orders.where((F.col("created_date") < start) | (F.col("created_date") >= end)), target)
    for name in ("users", "products"):
        wh.backfill(tables(spark, root, f"shop_{name}"), wh.warehouse_path(warehouse_root, name))
    for build in range(3):
        if build == 1:
            wh.overwrite_day(orders, target, day)
        build_models(spark, warehouse_root, f"{out}/{build}")
        run_concurrently({name: (lambda name=name: spark.table(name).write.parquet(f"{out}/{build}/{name}"))
                          for name in MODEL_NAMES if name.startswith("stg_")})
    read = lambda build, name: spark.read.parquet(f"{out}/{build}/{name}")
    changes = run_concurrently({name: (lambda name=name: (
        name, read(2, name).count(), count_changes(read(0, name), read(1, name)), count_changes(read(1, name), read(2, name)))) for name in MODEL_NAMES})
    return spark.createDataFrame(list(changes.values()), "model_name string, row_count bigint, load_changes bigint, rerun_changes bigint")


def ranked_fraud_users(spark: SparkSession, root: str) -> DataFrame:
    """The user fraud mart with its positions: most attempts first, then by name and e-mail."""
    mart = fraud_by_user(spark, root)
    order = [F.desc("total_fraud_attempts"), F.asc_nulls_first("user_name"), F.asc_nulls_first("email")]
    return agg.with_positions(mart, order).select("position", *mart.columns)


def score_quality(spark: SparkSession, root: str, first_held_out: str = "2026-03-01") -> DataFrame:
    """The learned fraud score on later orders than it learned from, beside the rules.

    Both are held against the reviewed status.  The score and flag of every held-out order
    are written below the work folder.
    """
    reviewed = reviewed_orders(tables(spark, root, "shop_orders")).withColumn("is_fraud", F.col("label") == 1)
    start, _ = day_bounds(first_held_out)
    model = train_fraud_model(reviewed.where(F.col("created_date") < start))
    held_out = reviewed.where(F.col("created_date") >= start)
    path = f"{work_dir(spark, 'score-quality')}/held_out"
    by_rules = (F.size("reasons") > 0).alias("rules_flagged")
    (score_with_model(model, score_orders(held_out)).select("order_id", "is_fraud", F.col("fraud_score").alias("score"),
                                                            (F.col("predicted_status") == FRAUD).alias("flagged"), by_rules)
     .write.parquet(path))
    scored = spark.read.parquet(path)
    rules = scored.select("is_fraud", F.col("rules_flagged").cast("double").alias("score"), F.col("rules_flagged").alias("flagged"))
    of_rules = detection_quality(rules).first()
    return detection_quality(scored).withColumns({f"rules_{c}": F.lit(of_rules[c]).cast("double") for c in ("precision", "recall", "auc")})


# --- reports over the staged orders ---------------------------------------

def fraud_amount_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Fraudulent order value per country; non-fraud rows add 0."""
    return staged_orders(spark, root).groupBy("country").agg(
        conditional_sum(agg.is_fraud(), F.col("amount")).alias("fraud_amount"))


def fraud_count_by_country(spark: SparkSession, root: str) -> DataFrame:
    return staged_orders(spark, root).groupBy("country").agg(
        conditional_count(agg.is_fraud()).alias("fraud_count"))


def fraud_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    g = staged_orders(spark, root).groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"), conditional_count(agg.is_fraud()).alias("_fraud"))
    return g.select("country", "orders", percentage(F.col("_fraud"), F.col("orders")).alias("fraud_rate"))


def totals_by_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Order count and value per buyer id (orders without a buyer: one group)."""
    return agg.grouped_totals(staged_orders(spark, root), ["user_id"])


def fraud_countries_by_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct countries of each buyer's fraudulent orders."""
    frauds = staged_orders(spark, root).where(agg.is_fraud())
    pairs = frauds.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("user_id").agg(agg.distinct_list("country").alias("countries"))


def products_with_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Products, by id, with at least one fraudulent order."""
    g = staged_orders(spark, root).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        conditional_count(agg.is_fraud()).alias("fraud_cases"))
    return agg.groups_with_fraud(g)


def ranked_fraud_by_product(spark: SparkSession, root: str) -> DataFrame:
    """The product fraud mart ranked by fraud count, ties by group key."""
    mart = fraud_by_product(spark, root)
    order = [F.col("total_fraud_cases").desc(), F.col("category").asc_nulls_first(),
             F.col("product_name").asc_nulls_first()]
    ranked = agg.with_positions(mart, order)
    return ranked.select("position", "category", "product_name", "total_fraud_cases")


def daily_fraud_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_fraud_rate(staged_orders(spark, root))


def amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_amount_quantiles(_fact(spark, root))


def rule_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders whose status differs from what the current rules give."""
    orders = tables(spark, root, "shop_orders").where(
        F.col("quantity").isNotNull() & F.col("amount").isNotNull()
        & F.col("created_date").isNotNull() & F.col("status").isin(FRAUD, "genuine"))
    scored = score_orders(orders.withColumnRenamed("status", "stored_status"))
    return scored.where(F.col("status") != F.col("stored_status")).select(
        "order_id", F.col("stored_status").alias("status"), F.col("status").alias("rule_status"))


# --- reference SQL (DuckDB) over the same tables ---------------------------
# The warehouse view and staged models restated in SQL; each job's SQL adds
# its select.  Rates round half away from zero on exact integers.

STAGED_MODELS_CTE = """
with stg_orders as (
  select order_id, user_id, product_id, cast(coalesce(quantity, 0) as bigint) as quantity,
    cast(coalesce(amount, 0) as bigint) as amount, status, country,
    timezone('UTC', created_date) as created_at
  from shop_orders where created_date is not null
), stg_products as (
  select product_id, product_name, category, cast(coalesce(price, 0) as bigint) as price,
    timezone('UTC', created_date) as created_at
  from shop_products where created_date is not null
), stg_users as (
  select user_id, name, email, timezone('UTC', created_date) as created_at
  from shop_users where created_date is not null
), fact_orders as (
  select o.order_id, o.user_id, o.product_id, o.quantity, o.amount, o.status, o.country,
    o.created_at, p.category, p.product_name, p.price as unit_price
  from stg_orders o left join stg_products p on o.product_id = p.product_id
)
"""


def _rate_sql(part: str, whole: str) -> str:
    return (f"case when {whole} <> 0 then sign({part}) * sign({whole}) * "
            f"((abs(cast({part} as hugeint)) * 20000 + abs({whole})) // (2 * abs({whole})))"
            f" / 100.0 end")


STAGING_ORDERS_SQL = STAGED_MODELS_CTE + "select * from stg_orders"
STAGING_PRODUCTS_SQL = STAGED_MODELS_CTE + "select * from stg_products"
STAGING_USERS_SQL = STAGED_MODELS_CTE + "select * from stg_users"
USER_DIMENSION_SQL = STAGING_USERS_SQL
PRODUCT_DIMENSION_SQL = STAGING_PRODUCTS_SQL
FACT_WITH_USERS_SQL = STAGED_MODELS_CTE + """
select f.order_id, f.user_id, f.status, f.amount, f.country, u.name, u.email
from fact_orders f left join stg_users u on f.user_id = u.user_id
"""

BUILT_MODEL_COUNTS_SQL = STAGED_MODELS_CTE + """
select 'stg_users' as model_name, count(*) as row_count from stg_users
union all select 'stg_products', count(*) from stg_products
union all select 'stg_orders', count(*) from stg_orders
union all select 'dim_users', count(*) from stg_users
union all select 'dim_products', count(*) from stg_products
union all select 'fact_orders', count(*) from fact_orders
union all select 'mart_total_saved_grand', 1
union all select 'mart_fraud_by_product', count(*) from (
  select category, product_name from fact_orders group by 1, 2
  having sum(case when status = 'frauds' then 1 else 0 end) > 0)
union all select 'mart_fraud_analysis', count(*) from (
  select u.name, u.email from fact_orders f left join stg_users u on f.user_id = u.user_id
  where f.status = 'frauds' group by 1, 2)
"""

FRAUD_AMOUNT_BY_COUNTRY_SQL = STAGED_MODELS_CTE + """
select country, cast(sum(case when status = 'frauds' then amount else 0 end) as bigint)
  as fraud_amount
from stg_orders group by country
"""

FRAUD_COUNT_BY_COUNTRY_SQL = STAGED_MODELS_CTE + """
select country, count(*) filter (where status = 'frauds') as fraud_count
from stg_orders group by country
"""

FRAUD_RATE_BY_COUNTRY_SQL = STAGED_MODELS_CTE + f"""
, g as (
  select country, count(*) as orders, count(*) filter (where status = 'frauds') as frauds
  from stg_orders group by country
)
select country, orders, {_rate_sql('frauds', 'orders')} as fraud_rate from g
"""

TOTALS_BY_BUYER_SQL = STAGED_MODELS_CTE + """
select user_id, count(*) as order_count, cast(sum(amount) as bigint) as amount_sum
from stg_orders group by user_id
"""

FRAUD_COUNTRIES_BY_BUYER_SQL = STAGED_MODELS_CTE + """
select user_id, string_agg(distinct country, ', ' order by country) as countries
from stg_orders where status = 'frauds' group by user_id
"""

PRODUCTS_WITH_FRAUD_SQL = STAGED_MODELS_CTE + """
select product_id, count(*) as total_orders,
  count(*) filter (where status = 'frauds') as fraud_cases
from stg_orders group by product_id having count(*) filter (where status = 'frauds') > 0
"""

RANKED_FRAUD_BY_PRODUCT_SQL = STAGED_MODELS_CTE + """
, grouped as (
  select category, product_name,
    cast(sum(case when status = 'frauds' then 1 else 0 end) as bigint) as total_fraud_cases
  from fact_orders group by 1, 2
  having sum(case when status = 'frauds' then 1 else 0 end) > 0
)
select cast(row_number() over (order by total_fraud_cases desc, category asc nulls first,
                                product_name asc nulls first) as integer) as position,
  category, product_name, total_fraud_cases
from grouped
"""

DAILY_FRAUD_TREND_SQL = STAGED_MODELS_CTE + f"""
, g as (
  select cast(timezone('UTC', created_at) as date) as order_day, count(*) as orders,
    count(*) filter (where status = 'frauds') as fraud_cases,
    cast(sum(case when status = 'frauds' then amount else 0 end) as bigint) as fraud_value
  from stg_orders group by 1
)
select order_day, orders, fraud_cases, fraud_value,
  {_rate_sql('fraud_cases', 'orders')} as fraud_rate
from g
"""

RULE_OVERRIDES_SQL = """
with o as (
  select *, hour(created_date) as hr from shop_orders
  where quantity is not null and amount is not null and created_date is not null
    and status in ('frauds', 'genuine')
), r as (
  select order_id, status,
    case when country is distinct from 'ID'
           or (quantity > 100 and hr < 4) or (amount > 100000000 and hr < 4)
           or (coalesce(voucher_code, '') <> '' and amount < 5000000)
         then 'frauds' else 'genuine' end as rule_status
  from o
)
select * from r where status <> rule_status
"""
