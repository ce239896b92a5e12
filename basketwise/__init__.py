"""basketwise: retail invoice-line analytics as composable Spark DataFrame operators.

The package takes one raw table of invoice lines through a clean layer into
dashboard marts (RFM segments, cohort retention, product revenue, returns and
baskets), plus the loaders, exporters and streaming jobs that keep them fresh.
Every operator is DataFrame in, DataFrame out, so that Catalyst plans the work
and the cluster does it.
"""

__all__ = ["schema"]
