"""funnelkit: e-commerce traffic and funnel analytics on Spark.

Loads a web shop's raw sessions, pageviews, orders, order items, refunds and
products, checks their quality, builds a star schema with traffic-source and
page classification, and returns traffic, engagement, conversion, funnel and
period-over-period reports as DataFrames.  Everything is expressed with the
DataFrame API and built-in functions so Catalyst plans it and the work runs on
the executors.
"""

__version__ = "0.1.0"
