"""orrery: retail popularity and outlier-tolerant k-center clustering as Spark jobs.

Every operator is a plain function from DataFrames to DataFrames, so that
Catalyst plans the work; iterative algorithms drive a small loop on the
Spark driver that only ever holds centers and scalars.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
