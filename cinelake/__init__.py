"""cinelake: a Spark-native pipeline for a film and TV catalogue.

Paged list responses are landed whole as raw page versions, flattened into typed
items, cleaned into silver tables, checked, and modelled into marts. Every job is a
DataFrame plan that Catalyst optimises and Spark runs in parallel; no step collects
data on the driver beyond bounded, explicitly checked results.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
