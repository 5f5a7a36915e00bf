"""Table-writing jobs: the silver layer, the gold tasks and their dependencies, checks and publishing.

A job reads its inputs, writes each table it builds under a warehouse root, and returns a small report DataFrame of
``(table_name, rows)`` with the row count read back from the written table. The landed text is parsed once: silver
lines are kept until the landed lines change, and so are two summaries of them, which most tables read instead.

Each write makes a new version of its table (see ``sources.versions``). A DataFrame that was read before keeps its
rows, and a job stopped part-way and run again ends with the same tables.

Warehouse root: the session setting ``ledgerline.warehouse.dir`` when set, else a folder inside
``spark.sql.warehouse.dir`` that is named after the data folder and the state of its tables, so changed data never
meets old tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import __version__
from ledgerline.functions.sqlexpr import with_ctes
from ledgerline.operators import company, countries, customers, products, quality, returns, summaries
from ledgerline.operators import silver as silver_ops
from ledgerline.plans import inputs
from ledgerline.sources import csv_files, schemas, tables, versions

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, rows bigint"

GOLD_TABLES = (
    "company_monthly_kpis",
    "revenue_monthly",
    "executive_summary",
    "country_monthly_kpis",
    "country_kpis",
    "product_monthly_kpis",
    "product_kpis",
    "product_abc",
    "customer_monthly_kpis",
    "customer_kpis",
    "customer_retention_monthly",
    "returns_invoices",
    "returns_by_product",
    "returns_by_country",
    "returns_monthly",
)

RETURNS_TABLES = ("returns_invoices", "returns_by_product", "returns_by_country", "returns_monthly")

#: The name under which ``Warehouse.metrics`` counts the sale lines that cleaning drops.
DROPPED_SALES = "sale dropped for a price <= 0 or a cost < 0"

SILVER_TABLES = (
    "transactions_base",
    "invoices_fact",
    "credit_notes_fact",
    "dim_customer",
    "dim_product",
    "silver_country_monthly",
    "silver_customer_monthly",
    "silver_product_monthly",
)


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    configured = spark.conf.get("ledgerline.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    names = ("retail_lines", "product_labels", "customers_snapshot", "customers_monthly")
    state = [tables.table_state(spark, tables.table_path(data_dir, name)) for name in names]
    tag = hashlib.sha1("|".join([data_dir.rstrip("/"), *state]).encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerline/{__version__}/{tag}"


@dataclass
class Warehouse:
    """Where one data folder's layers are written, and the session that writes them.

    ``carry`` names landed columns that the silver lines keep. With ``landed_until``, which needs ``ingested_at`` among
    them, the tables are built as if later lines had not landed. ``written`` lists the tables written so far with their
    rows. ``metrics`` holds what was counted while writing: dropped sale lines, and rows that break a table's contract.
    """

    spark: SparkSession
    data_dir: str
    root: str
    use_feeds: bool = True
    carry: tuple[str, ...] = ()
    landed_until: dt.datetime | None = None
    written: list[tuple[str, int]] = field(default_factory=list)
    metrics: dict[str, int] = field(default_factory=dict)

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str, use_feeds: bool = True) -> Warehouse:
        return cls(spark, data_dir, warehouse_root(spark, data_dir), use_feeds)

    def path(self, layer: str, name: str) -> str:
        if layer == "gold" and not self.use_feeds:
            layer = "gold_from_lines"
        return f"{self.root}/{layer}/{name}"

    def current(self, layer: str, name: str, tag: str | None = None) -> str | None:
        """The folder of the table's current version, if there is one (made from ``tag``)."""
        return versions.current_version(self.spark, self.path(layer, name), tag)

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def write(
        self, df: DataFrame, layer: str, name: str, partition_by: str | None = None, tag: str = "v", met: bool = False
    ) -> int:
        """Write the table's next version, count its rows, and let readers see it.

        Rows of a partition meet first, so file counts follow the data and not the number of tasks. ``met`` says that
        they are together already.
        """
        writer = df.write
        if partition_by:
            writer = (df if met else df.hint("rebalance", F.col(partition_by))).write.partitionBy(partition_by)
        path = versions.new_version(self.path(layer, name), tag)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count()
        versions.make_current(self.spark, path)
        self.written.append((name, rows))
        log.info("wrote %s (%d rows) to %s", name, rows, path)
        return rows

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current(layer, name)
        if path is None:
            raise ValueError(f"no table {name} under {self.path(layer, name)}")
        if layer == "silver" and name == "transactions_base":
            return tables.read_silver_lines(self.spark, path, self.landed_until)
        return self.spark.read.parquet(path)

    def report(self, names: list[str] | None = None) -> DataFrame:
        rows = self.written if names is None else [r for r in self.written if r[0] in names]
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def count(self, observed: Observation, subject: str) -> None:
        """Keep what was counted during a write, and warn about each count above zero."""
        for name, n in observed.get.items():
            self.metrics[name] = n
            if n:
                log.warning("%s: %s on %d rows", subject, name, n)


# Silver layer.
def _lines_state(wh: Warehouse) -> str:
    return inputs.lines_state(wh.spark, wh.data_dir, wh.carry)


def write_silver_lines(wh: Warehouse) -> None:
    """Parse and clean the landed lines once; write them partitioned by month.

    Lines of a day meet first, so that no task has to sort a whole month. Dropped sale lines and breaches of the line
    contract are counted by the same pass, and kept in ``wh.metrics``.
    """
    dropped, breaches = Observation("dropped"), Observation("breaches")
    bronze = inputs.bronze_lines_by_day(wh.spark, wh.data_dir, wh.carry)
    bronze = bronze.observe(dropped, silver_ops.invalid_sales().alias(DROPPED_SALES))
    lines = silver_ops.transactions_base(bronze, wh.carry)
    lines = lines.observe(breaches, *quality.contract_counts(lines))
    wh.write(lines, "silver", "transactions_base", partition_by="YearMonth", tag=_lines_state(wh), met=True)
    wh.count(dropped, "landed lines")
    wh.count(breaches, "silver lines")


def silver_lines_written(wh: Warehouse) -> DataFrame:
    """The written silver lines, written first unless they come from the landed lines as they are now."""
    if wh.current("silver", "transactions_base", _lines_state(wh)) is None:
        write_silver_lines(wh)
    return wh.read("silver", "transactions_base")


def gold_lines_written(wh: Warehouse) -> DataFrame:
    return silver_ops.load_transactions(silver_lines_written(wh))


SUMMARIES = {"invoice_summary": summaries.invoice_summary, "product_summary": summaries.product_summary}


def summary_written(wh: Warehouse, name: str) -> DataFrame:
    """A stored summary of the silver lines, written first unless it comes from their current version."""
    lines = silver_lines_written(wh)
    source = wh.current("silver", "transactions_base").rpartition("-")[2]
    if wh.landed_until is not None:
        source += f"_until_{wh.landed_until:%Y%m%dT%H%M%S%f}"
    if wh.current("summaries", name, source) is None:
        before = list(wh.written)
        wh.write(SUMMARIES[name](lines), "summaries", name, partition_by="YearMonth", tag=source)
        wh.written[:] = before
    return wh.read("summaries", name)


def invoices_written(wh: Warehouse) -> DataFrame:
    return summary_written(wh, "invoice_summary")


def products_written(wh: Warehouse) -> DataFrame:
    return summary_written(wh, "product_summary")


def gold_invoices_written(wh: Warehouse) -> DataFrame:
    return silver_ops.load_transactions(invoices_written(wh))


def _labels(wh: Warehouse) -> DataFrame | None:
    return inputs.labels(wh.spark, wh.data_dir)


def _customer_kpis(wh: Warehouse) -> DataFrame:
    """From the CRM feeds when both exist and the warehouse uses them, else from the lines."""
    feeds = inputs.customer_feeds(wh.spark, wh.data_dir) if wh.use_feeds else None
    return customers.customer_kpis_from_feeds(*feeds) if feeds else customers.customer_kpis_from_lines(gold_invoices_written(wh))


def _retention(wh: Warehouse) -> DataFrame:
    feeds = inputs.customer_feeds(wh.spark, wh.data_dir) if wh.use_feeds else None
    if feeds:
        return customers.customer_retention_from_feeds(feeds[1])
    return customers.customer_retention_monthly(customers.customer_monthly_base(gold_invoices_written(wh)))


def _executive_summary(wh: Warehouse) -> DataFrame:
    """From the written company table, which is written first if it is missing."""
    if not wh.exists("gold", "company_monthly_kpis"):
        write_table(wh, "company_monthly_kpis")
    monthly = wh.read("gold", "company_monthly_kpis")
    if monthly.isEmpty():
        raise ValueError("the company monthly table is empty; no executive summary")
    return company.executive_summary(monthly)


def _product_abc(wh: Warehouse) -> DataFrame:
    if not wh.exists("gold", "product_kpis"):
        write_table(wh, "product_kpis")
    return products.product_abc(wh.read("gold", "product_kpis"))


# How each table of the silver and gold layers is built from what is written already. Only tables with distinct
# products, buyers or orders of a product read the lines, once each; the others read a summary.
BUILDS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "invoices_fact": lambda wh: silver_ops.invoices_fact(silver_lines_written(wh), invoices_written(wh)),
    "credit_notes_fact": lambda wh: silver_ops.credit_notes_fact(silver_lines_written(wh), invoices_written(wh)),
    "dim_customer": lambda wh: silver_ops.dim_customer(invoices_written(wh)),
    "dim_product": lambda wh: silver_ops.dim_product(silver_lines_written(wh), summary=products_written(wh)),
    "silver_country_monthly": lambda wh: silver_ops.silver_country_monthly(invoices_written(wh)),
    "silver_customer_monthly": lambda wh: silver_ops.silver_customer_monthly(invoices_written(wh)),
    "silver_product_monthly": lambda wh: silver_ops.silver_product_monthly(silver_lines_written(wh), products_written(wh)),
    "company_monthly_kpis": lambda wh: company.company_monthly_kpis(gold_invoices_written(wh)),
    "revenue_monthly": lambda wh: company.revenue_monthly(gold_invoices_written(wh)),
    "executive_summary": _executive_summary,
    "country_monthly_kpis": lambda wh: countries.country_monthly_kpis(gold_invoices_written(wh)),
    "country_kpis": lambda wh: countries.country_kpis(gold_invoices_written(wh)),
    "product_monthly_kpis": lambda wh: products.product_monthly_kpis(gold_lines_written(wh), _labels(wh), products_written(wh)),
    "product_kpis": lambda wh: products.product_kpis(gold_lines_written(wh), _labels(wh), products_written(wh)),
    "product_abc": _product_abc,
    "customer_monthly_kpis": lambda wh: customers.customer_monthly_kpis(customers.customer_monthly_base(gold_invoices_written(wh))),
    "customer_kpis": _customer_kpis,
    "customer_retention_monthly": _retention,
    "returns_invoices": lambda wh: returns.returns_invoices(gold_lines_written(wh)),
    "returns_by_product": lambda wh: returns.returns_by_product(products_written(wh)),
    "returns_by_country": lambda wh: returns.returns_by_country(gold_invoices_written(wh)),
    "returns_monthly": lambda wh: returns.returns_monthly(gold_invoices_written(wh)),
}


def write_table(wh: Warehouse, name: str) -> None:
    """Build a table and write it; gold tables with a contract are checked by the same pass."""
    df = BUILDS[name](wh)
    breaches = Observation(name) if name in quality.GOLD_CONTRACTS else None
    if breaches:
        df = df.observe(breaches, *quality.contract_counts(df, name))
    wh.write(df, "gold" if name in GOLD_TABLES else "silver", name)
    if breaches:
        wh.count(breaches, name)


def _writes(*names: str) -> Callable[[Warehouse], None]:
    def task(wh: Warehouse) -> None:
        for name in names:
            write_table(wh, name)

    return task


# Task name -> (tasks it needs, task).
TASKS: dict[str, tuple[tuple[str, ...], Callable[[Warehouse], None]]] = {
    "transactions_base": ((), write_silver_lines),
    "company_monthly_kpis": (("transactions_base",), _writes("company_monthly_kpis")),
    "country_tables": (("transactions_base",), _writes("country_monthly_kpis", "country_kpis")),
    "product_tables": (("transactions_base",), _writes("product_monthly_kpis", "product_kpis", "product_abc")),
    "customer_monthly_kpis": (("transactions_base",), _writes("customer_monthly_kpis")),
    "customer_tables": ((), _writes("customer_kpis", "customer_retention_monthly")),
    "returns_tables": (("transactions_base",), _writes(*RETURNS_TABLES)),
    "revenue_monthly": (("transactions_base",), _writes("revenue_monthly")),
    "executive_summary": (("company_monthly_kpis",), _writes("executive_summary")),
}

GOLD_TASK_ORDER = (
    "company_monthly_kpis",
    "country_tables",
    "product_tables",
    "customer_monthly_kpis",
    "customer_tables",
    "returns_tables",
    "revenue_monthly",
    "executive_summary",
)


def resolve(targets: list[str]) -> list[str]:
    """The targets and everything they need, each once, dependencies first; unknown names fail."""
    unknown = [t for t in targets if t not in TASKS]
    if unknown:
        raise ValueError(f"unknown task(s): {', '.join(unknown)}; known: {', '.join(TASKS)}")
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for need in TASKS[name][0]:
            visit(need)
        order.append(name)

    for t in targets:
        visit(t)
    return order


def run_tasks(wh: Warehouse, names: list[str]) -> DataFrame:
    for name in names:
        TASKS[name][1](wh)
    return wh.report()


# Entry points of (spark, data_dir).
def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole silver layer from the landed lines; report each table and its rows."""
    wh = Warehouse.for_data(spark, data_dir)
    write_silver_lines(wh)
    wh.write(silver_ops.rejected_lines(inputs.bronze_lines(spark, data_dir)), "quarantine", "rejected_lines")
    for name in SILVER_TABLES[1:]:
        write_table(wh, name)
    return wh.report(list(SILVER_TABLES))


def _fresh_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = Warehouse.for_data(spark, data_dir)
    write_silver_lines(wh)
    wh.written.clear()
    return wh


def country_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh_silver(spark, data_dir)
    return run_tasks(wh, ["country_tables"])


def product_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh_silver(spark, data_dir)
    return run_tasks(wh, ["product_tables"])


def customer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.for_data(spark, data_dir)
    return run_tasks(wh, ["customer_tables"])


def returns_tables(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Write the four returns tables, from the landed lines or from another line table given as ``lines``."""
    if lines is None:
        return run_tasks(_fresh_silver(spark, data_dir), ["returns_tables"])
    wh = Warehouse.for_data(spark, data_dir)
    _write_returns_of(wh, lines)
    return wh.report()


def _write_returns_of(wh: Warehouse, lines: DataFrame) -> None:
    """The four returns tables of another line table, which is conformed first."""
    conformed = silver_ops.conform_lines(lines)
    for name in RETURNS_TABLES:
        wh.write(getattr(returns, name)(conformed), "gold", name)


def returns_tables_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returns tables of the uncleaned bronze lines, in a folder of their own, with control totals per table."""
    wh = Warehouse.for_data(spark, data_dir)
    wh.root = f"{wh.root}/from_bronze_lines"
    _write_returns_of(wh, inputs.bronze_lines(spark, data_dir))
    totals = [
        wh.read("gold", name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            *[F.sum(c).alias(c) for c in ("return_units_abs", "returns_value", "returns_cogs")],
        )
        for name in RETURNS_TABLES
    ]
    return reduce(DataFrame.unionByName, totals)


def silver_rebuild_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace both silver customer tables from the CRM feeds, without reading the lines; return the dimension."""
    wh = Warehouse.for_data(spark, data_dir)
    snapshot = tables.read_customers_snapshot(spark, tables.table_path(data_dir, "customers_snapshot"))
    monthly = inputs.customers_monthly_feed(spark, data_dir)
    wh.write(customers.silver_customer_monthly_from_feed(monthly), "silver", "silver_customer_monthly")
    wh.write(customers.dim_customer_from_feed(snapshot), "silver", "dim_customer")
    return wh.read("silver", "dim_customer")


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all fifteen gold tables from the silver lines (written first if missing)."""
    wh = Warehouse.for_data(spark, data_dir)
    silver_lines_written(wh)
    wh.written.clear()
    return run_tasks(wh, list(GOLD_TASK_ORDER))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines to silver lines, then every gold table."""
    wh = Warehouse.for_data(spark, data_dir)
    return run_tasks(wh, ["transactions_base", *GOLD_TASK_ORDER])


def run_artifacts(spark: SparkSession, data_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Run the named tasks and what they need, each once."""
    order = resolve(list(targets) if targets is not None else ["executive_summary", "country_tables"])
    return run_tasks(Warehouse.for_data(spark, data_dir), order)


def lines_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver lines as headered UTF-8 CSV and read them back. Earlier exports stay."""
    wh = Warehouse.for_data(spark, data_dir)
    path = versions.new_version(wh.path("export", "transactions_base_csv"))
    csv_files.write_csv(silver_lines_written(wh), path)
    versions.make_current(spark, path)
    return csv_files.read_csv(spark, path, schemas.SILVER_LINES)


def _written_gold(spark: SparkSession, data_dir: str, use_feeds: bool = True) -> dict[str, DataFrame]:
    """Every gold table, written first where it is missing, and read back by name."""
    wh = Warehouse.for_data(spark, data_dir, use_feeds)
    if not all(wh.exists("gold", name) for name in GOLD_TABLES):
        run_tasks(wh, list(GOLD_TASK_ORDER))
    return read_gold(wh)


def read_gold(wh: Warehouse) -> dict[str, DataFrame]:
    """The gold tables that exist, by name; fails when there is none."""
    found = {name: wh.read("gold", name) for name in GOLD_TABLES if wh.exists("gold", name)}
    if not found:
        raise ValueError(f"no gold table under {wh.root}/gold")
    return found


def publish_gold_tables(spark: SparkSession, data_dir: str, dataset: str = "retail_gold") -> DataFrame:
    """Replace ``dataset.<table>`` in the catalog with each gold table; report rows loaded.

    All tables are copied to fresh folders first. Only then does the catalog switch to them, table by table, which
    takes moments. So a stop while writing leaves every published table as it was, and publishing again never appends.
    """
    wh = Warehouse.for_data(spark, data_dir)
    copies = Warehouse(spark, data_dir, f"{wh.root}/catalog")
    for name, df in _written_gold(spark, data_dir).items():
        copies.write(df, dataset, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dataset} LOCATION '{wh.root}/catalog/{dataset}.db'")
    for name, _ in copies.written:
        _switch_table(spark, f"{dataset}.{name}", copies.current(dataset, name))
    loaded = [(name, spark.table(f"{dataset}.{name}").count()) for name, _ in copies.written]
    return spark.createDataFrame(loaded, REPORT_SCHEMA)


def _switch_table(spark: SparkSession, table: str, location: str) -> None:
    """Point an external catalog table at another folder; it is made anew if it is missing or its columns differ."""
    schema = spark.read.parquet(location).schema
    if spark.catalog.tableExists(table) and spark.table(table).dtypes == [(f.name, f.dataType.simpleString()) for f in schema]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
    spark.catalog.refreshTable(table)


def gold_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gold_table_summary(_written_gold(spark, data_dir, use_feeds=False))


def nonfinite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nonfinite_audit(_written_gold(spark, data_dir, use_feeds=False))


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold check job in one long table: ``check, subject, metric, value``.

    Table summaries (rows, columns), the non-finite audit, the monthly
    country-company reconciliation and the top returned country-months.
    """
    gold = _written_gold(spark, data_dir, use_feeds=False)
    summary = quality.gold_table_summary(gold)
    audit = quality.nonfinite_audit(gold)
    recon = quality.reconcile_country_company(gold["company_monthly_kpis"], gold["country_monthly_kpis"])
    top = quality.top_returns(gold["country_monthly_kpis"])

    def rows(df: DataFrame, check: str, subject: F.Column, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(check).alias("check"),
            subject.alias("subject"),
            F.explode(
                F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
            ).alias("v"),
        ).select("check", "subject", "v.metric", "v.value")

    parts = [
        rows(summary, "table_summary", F.col("table_name"), ["rows", "columns"]),
        rows(audit, "nonfinite", F.concat_ws(".", "table_name", "column"), ["missing", "infinite"]),
        rows(
            recon.withColumn("mismatch", F.col("mismatch").cast("int")),
            "reconcile_country_company",
            F.col("YearMonth"),
            ["company_net_sales", "country_net_sales", "gap", "mismatch"],
        ),
        rows(top, "top_returns", F.concat_ws(" ", F.col("rank").cast("string"), "Country", "YearMonth"), ["returns_value"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the job reports: the row count of each table a job writes, over the
# line layers of ``silver.with_line_layers``. The customer tables come from the CRM feeds.
def _gold_table_sql(use_feeds: bool = True) -> dict[str, str]:
    return {
        "company_monthly_kpis": company.COMPANY_MONTHLY_KPIS_SQL,
        "revenue_monthly": company.REVENUE_MONTHLY_SQL,
        "executive_summary": company.EXECUTIVE_SUMMARY_SQL,
        "country_monthly_kpis": countries.COUNTRY_MONTHLY_KPIS_SQL,
        "country_kpis": countries.COUNTRY_KPIS_SQL,
        "product_monthly_kpis": products.PRODUCT_MONTHLY_KPIS_SQL,
        "product_kpis": products.PRODUCT_KPIS_SQL,
        "product_abc": products.PRODUCT_ABC_SQL,
        "customer_monthly_kpis": customers.CUSTOMER_MONTHLY_KPIS_SQL,
        "customer_kpis": customers.CUSTOMER_KPIS_FROM_FEEDS_SQL if use_feeds else customers.CUSTOMER_KPIS_SQL,
        "customer_retention_monthly": (
            customers.CUSTOMER_RETENTION_FROM_FEEDS_SQL if use_feeds else customers.CUSTOMER_RETENTION_MONTHLY_SQL
        ),
        "returns_invoices": returns.RETURNS_INVOICES_SQL,
        "returns_by_product": returns.RETURNS_BY_PRODUCT_SQL,
        "returns_by_country": returns.RETURNS_BY_COUNTRY_SQL,
        "returns_monthly": returns.RETURNS_MONTHLY_SQL,
    }


def _report_sql(tables_sql: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (\n{sql}\n)" for name, sql in tables_sql.items()
    )


_GOLD_SQL = _gold_table_sql()
_SILVER_SQL = {
    "transactions_base": "SELECT * FROM silver",
    "invoices_fact": silver_ops.INVOICES_FACT_SQL,
    "credit_notes_fact": silver_ops.CREDIT_NOTES_FACT_SQL,
    "dim_customer": silver_ops.DIM_CUSTOMER_SQL,
    "dim_product": silver_ops.DIM_PRODUCT_SQL,
    "silver_country_monthly": silver_ops.SILVER_COUNTRY_MONTHLY_SQL,
    "silver_customer_monthly": silver_ops.SILVER_CUSTOMER_MONTHLY_SQL,
    "silver_product_monthly": silver_ops.SILVER_PRODUCT_MONTHLY_SQL,
}


def _pick(*names: str) -> dict[str, str]:
    return {n: _GOLD_SQL[n] for n in names}


SILVER_REBUILD_SQL = _report_sql(_SILVER_SQL)
COUNTRY_TABLES_SQL = _report_sql(_pick("country_monthly_kpis", "country_kpis"))
PRODUCT_TABLES_SQL = _report_sql(_pick("product_monthly_kpis", "product_kpis", "product_abc"))
CUSTOMER_TABLES_SQL = _report_sql(_pick("customer_kpis", "customer_retention_monthly"))
RETURNS_TABLES_SQL = _report_sql(_pick("returns_invoices", "returns_by_product", "returns_by_country", "returns_monthly"))
GOLD_REBUILD_SQL = _report_sql(_GOLD_SQL)
FULL_REFRESH_SQL = _report_sql({"transactions_base": "SELECT * FROM silver", **_GOLD_SQL})
RUN_ARTIFACTS_SQL = _report_sql(
    {"transactions_base": "SELECT * FROM silver", **_pick("company_monthly_kpis", "executive_summary",
                                                         "country_monthly_kpis", "country_kpis")}
)
PUBLISH_GOLD_TABLES_SQL = GOLD_REBUILD_SQL

# Column count of each gold table, and the ratio columns it carries, as the tables define them.
GOLD_COLUMN_COUNTS = {
    "company_monthly_kpis": 14,
    "revenue_monthly": 13,
    "executive_summary": 12,
    "country_monthly_kpis": 18,
    "country_kpis": 14,
    "product_monthly_kpis": 18,
    "product_kpis": 16,
    "product_abc": 3,
    "customer_monthly_kpis": 13,
    "customer_kpis": 23,
    "customer_retention_monthly": 6,
    "returns_invoices": 9,
    "returns_by_product": 11,
    "returns_by_country": 11,
    "returns_monthly": 11,
}
GOLD_TABLES_WITH_PERIOD = (
    "company_monthly_kpis",
    "revenue_monthly",
    "country_monthly_kpis",
    "product_monthly_kpis",
    "customer_monthly_kpis",
    "customer_retention_monthly",
    "returns_invoices",
    "returns_monthly",
)
GOLD_RATIO_COLUMNS = {
    "company_monthly_kpis": ("aov", "gross_margin_pct", "return_rate_value"),
    "executive_summary": ("gross_margin_pct",),
    "country_monthly_kpis": ("aov", "gross_margin_pct", "return_rate_value", "return_rate_units"),
    "country_kpis": ("gross_margin_pct",),
    "product_monthly_kpis": ("aov", "gross_margin_pct", "return_rate_value", "return_rate_units"),
    "product_kpis": ("gross_margin_pct", "return_rate_value", "return_rate_units"),
    "customer_monthly_kpis": ("aov", "gross_margin_pct"),
    "customer_kpis": ("aov", "gross_margin_pct"),
    "returns_by_product": ("return_rate_value", "return_rate_units"),
    "returns_by_country": ("return_rate_value", "return_rate_units"),
    "returns_monthly": ("return_rate_value", "return_rate_units"),
}


def _summary_sql(name: str) -> str:
    lo, hi = ("min(period)", "max(period)") if name in GOLD_TABLES_WITH_PERIOD else ("NULL", "NULL")
    return (
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST({GOLD_COLUMN_COUNTS[name]} AS INTEGER) AS columns, CAST({lo} AS DATE) AS min_period, "
        f"CAST({hi} AS DATE) AS max_period FROM t_{name}"
    )


def _nonfinite_sql(name: str, column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return (
        f"SELECT '{name}' AS table_name, '{column}' AS \"column\", "
        f"CAST(count_if({v} IS NULL OR isnan({v})) AS BIGINT) AS missing, "
        f"CAST(count_if(coalesce(isinf({v}), false)) AS BIGINT) AS infinite FROM t_{name}"
    )


_LINE_GOLD_CTES = [(f"t_{name}", sql) for name, sql in _gold_table_sql(use_feeds=False).items()]
GOLD_TABLE_SUMMARY_SQL = with_ctes(_LINE_GOLD_CTES, "\nUNION ALL\n".join(_summary_sql(n) for n in GOLD_COLUMN_COUNTS))
NONFINITE_AUDIT_SQL = with_ctes(
    _LINE_GOLD_CTES,
    "\nUNION ALL\n".join(_nonfinite_sql(n, c) for n, cols in GOLD_RATIO_COLUMNS.items() for c in cols),
)

# The returns tables over conformed bronze lines, which take the place of the gold lines.
def _returns_control_sql(name: str, sql: str) -> str:
    sums = ", ".join(f"sum({c}) AS {c}" for c in ("return_units_abs", "returns_value", "returns_cogs"))
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows, {sums} FROM ({sql})"


RETURNS_TABLES_FROM_LINES_SQL = with_ctes(
    [("gold", silver_ops.with_line_layers(silver_ops.CONFORM_LINES_SQL))],
    "\nUNION ALL\n".join(
        _returns_control_sql(name, _GOLD_SQL[name])
        for name in ("returns_invoices", "returns_by_product", "returns_by_country", "returns_monthly")
    ),
)
