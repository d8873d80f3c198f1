"""Spark jobs for trade log analytics at a wine and spirits trading desk.

The library reconstructs trades from gateway logs, values them at the market price as of trade time and
reports on sales, inventory, prices and data quality. See README.md for an overview.
"""

__version__ = "0.1.0"
