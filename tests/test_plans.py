"""Physical plans stay in the JVM and read only what they need."""

import os

from ledgerline.plans import batch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("company_monthly_kpis", "country_monthly_kpis", "product_monthly_kpis", "customer_monthly_kpis",
                 "returns_by_product", "dim_product", "silver_customer_monthly", "bronze_profile"):
        plan = plan_of(getattr(batch, name)(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(batch.company_monthly_kpis(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Description" not in scan and "source_file" not in scan
    assert "InvoiceNo" in scan and "Quantity" in scan


def test_catalog_labels_join_after_aggregation(spark, data_root):
    df = batch.product_kpis(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    assert "Join" in plan
    # The label join sits above the product aggregation, so it sees one row per product.
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_line_aggregations_stay_hash_based(spark, data_root):
    """Aggregations over the lines must not fall back to sorting; only small second levels may."""
    folder = os.path.join(data_root, "sf0.001")
    for name in ("country_kpis", "company_monthly_kpis", "customer_snapshot", "returns_monthly"):
        assert "SortAggregate" not in plan_of(getattr(batch, name)(spark, folder)), name
    for name in ("invoices_fact", "product_kpis"):
        plan = plan_of(getattr(batch, name)(spark, folder))
        lines_agg = [line for line in plan.splitlines() if "sum(" in line and "Aggregate" in line]
        assert lines_agg and all("HashAggregate" in line for line in lines_agg), name
