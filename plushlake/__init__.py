"""plushlake: web-shop analytics on Spark.

Raw shop tables (products, website sessions and pageviews, orders, order items and item
refunds) are typed by staging functions, aggregated into marts and analytic reports, checked
for data quality and published as versioned Parquet tables.  Every operator is a
``DataFrame -> DataFrame`` function so Catalyst sees one plan per output.
"""

from plushlake.session import configure_session, work_root

__all__ = ["configure_session", "work_root"]
