"""Data-quality checks. Each returns a small DataFrame instead of printing or raising."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import sqlexpr
from ledgerline.functions.numbers import report_round
from ledgerline.operators.company import COMPANY_MONTHLY_KPIS_SQL, REVENUE_MONTHLY_SQL
from ledgerline.operators.countries import COUNTRY_MONTHLY_KPIS_SQL
from ledgerline.operators.customers import (
    CUSTOMER_MONTHLY_BASE_SQL,
    CUSTOMER_MONTHLY_KPIS_SQL,
    CUSTOMER_RETENTION_MONTHLY_SQL,
)
from ledgerline.operators.products import PRODUCT_MONTHLY_KPIS_SQL
from ledgerline.operators.ranking import exact_quantiles

# The silver line contract: column -> (accepted Spark types, nullable).
LINE_CONTRACT: dict[str, tuple[tuple[type, ...], bool]] = {
    "InvoiceNo": ((T.StringType,), False),
    "StockCode": ((T.StringType,), False),
    "Description": ((T.StringType,), True),
    "Quantity": ((T.DecimalType, T.DoubleType), False),
    "InvoiceDate": ((T.DateType, T.TimestampType, T.TimestampNTZType), False),
    "UnitPrice": ((T.DecimalType, T.DoubleType), False),
    "CustomerID": ((T.StringType,), True),
    "Country": ((T.StringType,), True),
    "UnitCost": ((T.DecimalType, T.DoubleType), False),
    "Sales": ((T.DecimalType, T.DoubleType), False),
    "COGS": ((T.DecimalType, T.DoubleType), False),
    "GrossProfit": ((T.DecimalType, T.DoubleType), False),
    "IsReturn": ((T.BooleanType,), False),
    "YearMonth": ((T.StringType,), False),
}

_NUM = (T.DecimalType, T.DoubleType, T.LongType, T.IntegerType)
_COUNT = (T.LongType, T.IntegerType)
_DATE = (T.DateType, T.TimestampType, T.TimestampNTZType)
_STR = (T.StringType,)

# The four gold KPI contracts: table -> [(column, accepted types, rules)].
_GOLD_COMMON = [
    ("period", _DATE, ("not_null",)),
    ("YearMonth", _STR, ("not_null",)),
    ("gmv", _NUM, ("not_null",)),
    ("returns_value", _NUM, ("not_null",)),
    ("net_sales", _NUM, ("not_null",)),
    ("cogs_net", _NUM, ("not_null",)),
    ("gp_net", _NUM, ("not_null",)),
    ("orders", _COUNT, ("ge_0",)),
]
GOLD_CONTRACTS: dict[str, list[tuple[str, tuple[type, ...], tuple[str, ...]]]] = {
    "company_monthly_kpis": _GOLD_COMMON
    + [("items_sold", _NUM, ("not_null",)), ("customers", _COUNT, ("ge_0",))],
    "country_monthly_kpis": _GOLD_COMMON
    + [
        ("items_sold", _NUM, ("not_null",)),
        ("customers", _COUNT, ("ge_0",)),
        ("Country", _STR, ("not_null",)),
        ("return_units_abs", _NUM, ("not_null",)),
    ],
    "product_monthly_kpis": _GOLD_COMMON
    + [
        ("StockCode", _STR, ("not_null",)),
        ("units_sold", _NUM, ("not_null",)),
        ("return_units_abs", _NUM, ("not_null",)),
        ("buyers", _COUNT, ("ge_0",)),
    ],
    "customer_monthly_kpis": _GOLD_COMMON + [("items_sold", _NUM, ("not_null",))],
}

_RULE_TEST = {
    "not_null": lambda c: F.col(c).isNull(),
    "ge_0": lambda c: F.col(c).isNull() | (F.col(c) < 0),
}

_VIOLATION_SCHEMA = "column string, rule string, failures bigint"


def _check(df: DataFrame, spec: list[tuple[str, tuple[type, ...], tuple[str, ...]]]) -> DataFrame:
    """Count failing rows per (column, rule) in one aggregation; keep rules that fail."""
    present = {f.name: f.dataType for f in df.schema.fields}
    counters: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    pairs: list[tuple[str, str, str]] = []
    for column, types, rules in spec:
        if column not in present:
            pairs.append((column, "present", "_rows"))
            continue
        if not isinstance(present[column], types):
            pairs.append((column, "type", "_rows"))
        for rule in rules:
            alias = f"_{len(pairs)}"
            counters.append(F.count_if(_RULE_TEST[rule](column)).alias(alias))
            pairs.append((column, rule, alias))
    if not pairs:
        return df.sparkSession.createDataFrame([], _VIOLATION_SCHEMA)
    counts = df.agg(*counters)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"), F.col(a).cast("bigint").alias("failures"))
                    for c, r, a in pairs
                ]
            )
        ).alias("v")
    ).select("v.*")
    return stacked.filter(F.col("failures") > 0)


def contract_violations(lines: DataFrame) -> DataFrame:
    """(column, rule, failures) for every failing rule of the silver line contract."""
    spec = [(c, types, () if nullable else ("not_null",)) for c, (types, nullable) in LINE_CONTRACT.items()]
    return _check(lines, spec)


def contract_counts(df: DataFrame, table: str | None = None) -> list[Column]:
    """The value rules of a gold table's contract, or of the line contract, as counts of failing rows to observe."""
    spec = GOLD_CONTRACTS[table] if table else [(c, t, () if n else ("not_null",)) for c, (t, n) in LINE_CONTRACT.items()]
    return [F.count_if(_RULE_TEST[r](c)).alias(f"{c} {r} fails") for c, _, rules in spec if c in df.columns for r in rules]


def gold_contract_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column, rule, failures) over the four gold KPI contracts."""
    parts = [
        _check(tables[name], spec).select(F.lit(name).alias("table_name"), "column", "rule", "failures")
        for name, spec in GOLD_CONTRACTS.items()
        if name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def gold_table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count and period range per table; one small aggregation each."""
    if not tables:
        raise ValueError("no gold table to summarise")
    parts = []
    for name, df in tables.items():
        has_period = "period" in df.columns
        lo = F.min(F.to_date("period")) if has_period else F.lit(None).cast("date")
        hi = F.max(F.to_date("period")) if has_period else F.lit(None).cast("date")
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
                lo.alias("min_period"),
                hi.alias("max_period"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


RATIO_COLUMNS = ("aov", "gross_margin_pct", "return_rate_value", "return_rate_units")


def nonfinite_audit(tables: dict[str, DataFrame], columns: tuple[str, ...] = RATIO_COLUMNS) -> DataFrame:
    """Missing (null or NaN) and infinite values per ratio column present in each table."""
    parts = []
    for name, df in tables.items():
        present = [c for c in columns if c in df.columns]
        if not present:
            continue
        aggs = []
        for c in present:
            v = F.col(c).cast("double")
            aggs.append(F.count_if(v.isNull() | F.isnan(v)).alias(f"{c}__missing"))
            aggs.append(F.count_if(F.abs(v) == float("inf")).alias(f"{c}__infinite"))
        counts = df.agg(*aggs)
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(c).alias("column"),
                                F.col(f"{c}__missing").cast("bigint").alias("missing"),
                                F.col(f"{c}__infinite").cast("bigint").alias("infinite"),
                            )
                            for c in present
                        ]
                    )
                ).alias("v")
            ).select("v.*")
        )
    return reduce(DataFrame.unionByName, parts)


def _month_sum(df: DataFrame, value: str, alias: str) -> DataFrame:
    """Exact sum of a 4-place report column per month, rounded to cents."""
    return df.groupBy("YearMonth").agg(
        report_round(F.sum(F.col(value).cast("decimal(38,4)")), 2).alias(alias)
    )


def reconcile_country_company(company: DataFrame, country: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per month: company net sales against summed country net sales; a missing side is a mismatch."""
    left = company.select("YearMonth", F.col("net_sales").alias("company_net_sales"))
    right = _month_sum(country, "net_sales", "country_net_sales")
    joined = left.join(right, "YearMonth", "full")
    gap = report_round(F.abs(F.col("company_net_sales") - F.col("country_net_sales")), 2)
    return joined.select(
        "YearMonth",
        "company_net_sales",
        "country_net_sales",
        gap.alias("gap"),
        F.coalesce(gap > tolerance, F.lit(True)).alias("mismatch"),
    )


def top_returns(country_monthly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` country-months with the largest returned value; ties by country, then month."""
    order = [F.col("returns_value").desc(), F.col("Country").asc(), F.col("YearMonth").asc()]
    top = country_monthly.select("Country", "YearMonth", "returns_value").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "Country", "YearMonth", "returns_value"
    )


def kpi_consistency_check(
    company: DataFrame, revenue: DataFrame, country: DataFrame, customer_base: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Per month: net sales of the company, revenue, country and customer tables side by side."""
    sides = [
        company.select("YearMonth", F.col("net_sales").alias("company")),
        revenue.select("YearMonth", F.col("net_sales").alias("revenue")),
        _month_sum(country, "net_sales", "countries"),
        _month_sum(customer_base, "net_sales", "customers"),
    ]
    joined = reduce(lambda a, b: a.join(b, "YearMonth", "full"), sides)
    names = ["company", "revenue", "countries", "customers"]
    present = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in names])
    spread = F.greatest(*[F.col(c) for c in names]) - F.least(*[F.col(c) for c in names])
    max_gap = F.when(present >= 2, report_round(spread, 2)).otherwise(F.lit(0.0))
    return joined.select(
        "YearMonth",
        *names,
        max_gap.alias("max_gap"),
        ((present == 4) & (max_gap <= tolerance)).alias("consistent"),
    )


def retention_identity_check(retention: DataFrame) -> DataFrame:
    """The bookkeeping identities of the retention table, shown per period."""
    inflow = F.col("new_customers") + F.col("retained") + F.col("reactivated")
    before = F.lag("active_customers").over(Window.orderBy("period"))
    expected_churn = F.coalesce(before - F.col("retained"), F.lit(0))
    return retention.select(
        "period",
        "active_customers",
        inflow.cast("bigint").alias("inflow"),
        (inflow == F.col("active_customers")).alias("balanced"),
        (F.col("churned") == expected_churn).alias("churn_balanced"),
    )


DESCRIBE_MEASURES = ("Sales", "COGS", "GrossProfit")


def bronze_describe(bronze: DataFrame, approx_accuracy: int | None = None, buckets: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the line amounts, to 2 places.

    Quartiles are exact by default, found by a distributed rank of the
    distinct values (``ranking.exact_quantiles``), so no single task holds a
    whole column. With ``approx_accuracy`` they come from ``percentile_approx``
    and are returned unrounded, each a value of the measure in the input.
    """
    long = bronze.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in DESCRIBE_MEASURES])
        ).alias("v")
    ).select("v.measure", "v.value")
    stats = long.groupBy("measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp(F.col("value").cast("double")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *(
            []
            if approx_accuracy is None
            else [F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75], approx_accuracy).alias("_q")]
        ),
    )
    if approx_accuracy is None:
        quartiles = exact_quantiles(long, "measure", "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, buckets)
        stats = stats.join(quartiles, "measure", "left")
    else:
        stats = stats.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]).drop("_q")
    rounded = ("mean", "std", "min", "p25", "p50", "p75", "max") if approx_accuracy is None else ("mean", "std", "min", "max")
    return stats.select(
        "measure",
        "count",
        *[report_round(c, 2).alias(c) if c in rounded else F.col(c).cast("double").alias(c)
          for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
    )


# Reference SQL (DuckDB) over the line layers (see ``silver.with_line_layers``).
def _violations_sql(source: str, spec: list[tuple[str, str]], table: str | None = None) -> str:
    """Failing (column, rule) rows of ``source``; ``spec`` lists (column, rule)."""
    test = {"not_null": "{c} IS NULL", "ge_0": "{c} IS NULL OR {c} < 0"}
    head = f"'{table}' AS table_name, " if table else ""
    parts = [
        f"SELECT {head}'{c}' AS \"column\", '{r}' AS rule, CAST(count_if({test[r].format(c=c)}) AS BIGINT) AS failures "
        f"FROM {source}"
        for c, r in spec
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE failures > 0"


CONTRACT_VIOLATIONS_SQL = _violations_sql(
    "gold", [(c, "not_null") for c, (_, nullable) in LINE_CONTRACT.items() if not nullable]
)

_GOLD_SOURCES = {
    "company_monthly_kpis": COMPANY_MONTHLY_KPIS_SQL,
    "country_monthly_kpis": COUNTRY_MONTHLY_KPIS_SQL,
    "product_monthly_kpis": PRODUCT_MONTHLY_KPIS_SQL,
    "customer_monthly_kpis": CUSTOMER_MONTHLY_KPIS_SQL,
}
GOLD_CONTRACT_VIOLATIONS_SQL = sqlexpr.with_ctes(
    [(f"t_{name}", sql) for name, sql in _GOLD_SOURCES.items()],
    "\nUNION ALL\n".join(
        f"SELECT * FROM ({_violations_sql(f't_{name}', [(c, rules[0]) for c, _, rules in GOLD_CONTRACTS[name]], name)})"
        for name in _GOLD_SOURCES
    ),
)

_EXACT_MONTH_SUM = sqlexpr.rnd("sum(CAST(net_sales AS DECIMAL(38,4)))", 2)
_GAP = sqlexpr.rnd("abs(company_net_sales - country_net_sales)", 2)

RECONCILE_COUNTRY_COMPANY_SQL = sqlexpr.with_ctes(
    [("company", COMPANY_MONTHLY_KPIS_SQL), ("country", COUNTRY_MONTHLY_KPIS_SQL)],
    f"""
WITH k AS (SELECT YearMonth, {_EXACT_MONTH_SUM} AS country_net_sales FROM country GROUP BY YearMonth),
j AS (SELECT coalesce(c.YearMonth, k.YearMonth) AS YearMonth, c.net_sales AS company_net_sales, k.country_net_sales
      FROM company c FULL OUTER JOIN k ON c.YearMonth = k.YearMonth)
SELECT YearMonth, company_net_sales, country_net_sales, {_GAP} AS gap, coalesce({_GAP} > 1.0, true) AS mismatch
FROM j
""",
)

TOP_RETURNS_SQL = sqlexpr.with_ctes(
    [("country", COUNTRY_MONTHLY_KPIS_SQL)],
    """
SELECT CAST(row_number() OVER (ORDER BY returns_value DESC, Country ASC, YearMonth ASC) AS BIGINT) AS rank,
       Country, YearMonth, returns_value
FROM country ORDER BY returns_value DESC, Country ASC, YearMonth ASC LIMIT 5
""",
)

_SPREAD = sqlexpr.rnd("spread", 2)
KPI_CONSISTENCY_CHECK_SQL = sqlexpr.with_ctes(
    [
        ("company", COMPANY_MONTHLY_KPIS_SQL),
        ("revenue", REVENUE_MONTHLY_SQL),
        ("country", COUNTRY_MONTHLY_KPIS_SQL),
        ("base", CUSTOMER_MONTHLY_BASE_SQL),
    ],
    f"""
WITH months AS (SELECT YearMonth FROM company UNION SELECT YearMonth FROM revenue
                UNION SELECT YearMonth FROM country UNION SELECT YearMonth FROM base),
k AS (SELECT YearMonth, {_EXACT_MONTH_SUM} AS countries FROM country GROUP BY 1),
u AS (SELECT YearMonth, {_EXACT_MONTH_SUM} AS customers FROM base GROUP BY 1),
j AS (SELECT m.YearMonth, c.net_sales AS company, r.net_sales AS revenue, k.countries, u.customers
      FROM months m LEFT JOIN company c USING (YearMonth) LEFT JOIN revenue r USING (YearMonth)
      LEFT JOIN k USING (YearMonth) LEFT JOIN u USING (YearMonth)),
g AS (SELECT *, CAST(company IS NOT NULL AS INT) + CAST(revenue IS NOT NULL AS INT)
                + CAST(countries IS NOT NULL AS INT) + CAST(customers IS NOT NULL AS INT) AS present,
             greatest(company, revenue, countries, customers) - least(company, revenue, countries, customers) AS spread
      FROM j),
h AS (SELECT *, CASE WHEN present >= 2 THEN {_SPREAD} ELSE 0.0 END AS max_gap FROM g)
SELECT YearMonth, company, revenue, countries, customers, max_gap, present = 4 AND max_gap <= 1.0 AS consistent
FROM h
""",
)

RETENTION_IDENTITY_CHECK_SQL = sqlexpr.with_ctes(
    [("retention", CUSTOMER_RETENTION_MONTHLY_SQL)],
    """
SELECT period, active_customers, CAST(new_customers + retained + reactivated AS BIGINT) AS inflow,
       new_customers + retained + reactivated = active_customers AS balanced,
       churned = coalesce(lag(active_customers) OVER (ORDER BY period) - retained, 0) AS churn_balanced
FROM retention
""",
)


def _describe_sql(m: str) -> str:
    stats = {
        "mean": f"avg(CAST({m} AS DOUBLE))",
        "std": f"stddev_samp(CAST({m} AS DOUBLE))",
        "min": f"min({m})",
        "p25": f"quantile_cont(CAST({m} AS DOUBLE), 0.25)",
        "p50": f"quantile_cont(CAST({m} AS DOUBLE), 0.5)",
        "p75": f"quantile_cont(CAST({m} AS DOUBLE), 0.75)",
        "max": f"max({m})",
    }
    cols = ", ".join(f"{sqlexpr.rnd(e, 2)} AS {k}" for k, e in stats.items())
    return f"SELECT '{m}' AS measure, CAST(count({m}) AS BIGINT) AS count, {cols} FROM bronze"


BRONZE_DESCRIBE_SQL = "\nUNION ALL\n".join(_describe_sql(m) for m in DESCRIBE_MEASURES)
