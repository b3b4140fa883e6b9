"""slotwise: Spark-native settlement analytics for wind and solar portfolios.

The library turns raw inputs of a renewable portfolio traded on a quarter-hour
grid (versioned production forecasts, live and metered output, exchange trades,
contracts, grid-operator prices) into forecasts, best estimates of production,
trading figures, imbalance costs, invoices and performance reports.

Every operator is a function of DataFrames built on Spark's own functions, so
Catalyst plans the work and nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
