"""Sales analytics on Spark: invoice lines in, business KPIs out.

The package turns landed invoice lines into a bronze layer (typed lines with
amounts), a silver layer (clean lines, facts, dimensions, monthly measures)
and a gold layer (company, country, product, customer and returns KPIs),
plus data-quality checks. Every operator is a ``DataFrame -> DataFrame``
function built from native Spark expressions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
__version__ = "0.2.0"
