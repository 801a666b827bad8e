"""cartflow: shopping-behaviour analytics and repeat-purchase modelling on Spark.

The library turns raw grocery order tables into profiles, per-order and per-shopper
features, a "next order within seven days" label, a modelling table, fitted MLlib
classifiers and their evaluation. Every step is a function from DataFrames to
DataFrames, so the whole job is one lazy Spark plan until something is written.
"""

from cartflow.config import FEATURES, LABEL

__all__ = ["FEATURES", "LABEL"]
