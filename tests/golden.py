"""A small, made-up order extract covering every cleansing rule, and its expected layers.

Every row is invented for the tests. Columns not listed are NULL.
"""

from pyspark.sql import functions as F

from orderlake.schemas import SOURCE_SCHEMAS

# order_id, order_status, order_purchase_timestamp, order_delivered_customer_date, note
ROWS = [
    ("a", "delivered", "2017-10-02 10:00:00", "2017-10-10 21:00:00", "8 days; exact duplicate"),
    ("a", "delivered", "2017-10-02 10:00:00", "2017-10-10 21:00:00", "8 days; exact duplicate"),
    ("b", "delivered", "2017-10-02 23:59:59", "2017-10-03 00:00:01", "two seconds count as 1 day"),
    ("c", "delivered", "2017-10-02 00:00:00", "2017-10-04 23:59:59", "almost three days count as 2"),
    ("d", "delivered", "2017-10-02 12:00:00", "not-a-date", "counted but not averaged"),
    ("e", "shipped", "2017-10-02 13:00:00", None, "undelivered"),
    ("f", None, "2017-10-02 14:00:00", "2017-10-05 10:00:00", "NULL status is dropped"),
    ("g", None, "2017-10-02 15:00:00", None, "conflicting duplicate that loses"),
    ("g", "shipped", "2017-10-02 15:00:00", None, "conflicting duplicate that wins"),
    (None, "canceled", "2017-10-02 16:00:00", "2017-10-06 10:00:00", "NULL id is averaged but not counted"),
    (None, "canceled", "2017-10-02 17:00:00", "2017-10-06 11:00:00", "NULL ids collapse"),
    ("a", "delivered", "2017-10-03 00:00:00", "2017-10-01 09:00:00", "same id on another day; negative"),
    ("h", "Delivered", "2017-10-03 08:00:00", "2017-10-03 20:00:00", "case is kept; 0 days"),
    ("i", None, "2017-10-05 09:00:00", None, "cleansing empties this day"),
    ("j", "delivered", None, "2017-10-09 10:00:00", "never extracted"),
]

EXPECTED_GOLD = [
    ("2017-10-02", "canceled", 0, 4.0),
    ("2017-10-02", "delivered", 4, 3.67),
    ("2017-10-02", "shipped", 2, None),
    ("2017-10-03", "Delivered", 1, 0.0),
    ("2017-10-03", "delivered", 1, -2.0),
]

EXPECTED_COUNTS = {"2017-10-02": (11, 7, 3), "2017-10-03": (2, 2, 2), "2017-10-05": (1, 0, 0)}


def source(spark, rows=ROWS):
    """The rows as a raw order table, with the note kept as an extra pass-through column."""
    schema = SOURCE_SCHEMAS["shop_orders"]
    data = [
        (oid, f"cust-{oid}", st, p, None, None, d, "2017-10-30 00:00:00", note)
        for oid, st, p, d, note in rows
    ]
    ddl = ", ".join(f"{f.name} string" for f in schema.fields) + ", note string"
    return spark.createDataFrame(data, ddl)


def without_note(df):
    return df.drop("note") if "note" in df.columns else df


def gold_rows(df):
    return sorted(
        (tuple(r) for r in df.select("ingestion_date", "order_status", "total_orders", "avg_delivery_days").collect()),
        key=lambda r: (r[0], r[1]),
    )


def day_counts(df):
    return {r[0]: r[1] for r in df.groupBy("ingestion_date").agg(F.count(F.lit(1))).collect()}
