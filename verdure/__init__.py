"""verdure: a Spark-native warehouse for an online plant shop.

Raw change logs of orders, customers, products, promotions, budgets and the
click stream become cleaned (staged) tables, a shipping dimension, a purchase
fact and marts for finance, marketing and product teams, together with
incremental loading, type-2 history, data-quality checks and streaming jobs.

Every model is a function from DataFrames to a DataFrame; reading and writing
stay at the edges (``verdure.sources``), so Catalyst sees whole plans.
"""

__version__ = "0.1.0"
