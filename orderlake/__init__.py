"""orderlake: daily order analytics on Spark.

Orders are copied day by day from a transactional source into a raw layer
(bronze), cleansed into one row per day and order (silver) and summarised per
day and status (gold). Every layer is a Parquet table partitioned by purchase
day, so any day or range of days can be rebuilt without touching the others.
Around that core the package offers cleansing of the other marketplace tables,
an order model joining items and payments, customer, delivery, review and
sales analytics, approximate sketches, machine-learning jobs and Structured
Streaming versions of the layer jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
