"""Small clean boards shared by the report tests."""

import datetime as dt

from pyspark.sql import functions as F

D = dt.datetime
AS_OF = D(2025, 5, 20)

# Made up for these tests. Amounts are powers of two times a thousand, so that every sum tells which rows it holds.
DEALS = [
    ("d1", "Reservoir scan", "Closed Won", "Won", "Water", 64000.0, "High", D(2025, 2, 10), "Noor"),
    ("d2", "Quarry map", "Demo", "Open", "Mining", 32000.0, "Low", D(2025, 6, 12), "Ilse"),
    ("d3", "Canal twin", "Proposal", "Open", "Water", 16000.0, None, D(2025, 8, 1), "Noor"),
    ("d4", "Tram survey", "Closed Lost", "Dead", "Health", 8000.0, "Low", D(2025, 1, 20), "Ilse"),
    ("d5", "Dune watch", "Closed Won", "Won", "Water", None, "Medium", D(2025, 3, 2), "Ilse"),
]

ORDERS = [
    ("w1", "Reservoir scan", "Completed", "Billed", "Billed", "Water", D(2025, 3, 10), D(2025, 3, 14),
     4000.0, 2000.0, 1000.0, 2000.0, True, False, 4),
    ("w2", "Quarry map", "Ongoing", "Stuck", "Not Billed Yet", "Mining", D(2025, 4, 1), D(2025, 4, 21),
     8000.0, 1000.0, 0.0, 7000.0, False, False, 20),
    ("w3", "Harbour plan", "Completed", "Update Required", "Pending", "Transport", D(2025, 4, 30), D(2025, 4, 30),
     16000.0, 0.0, 0.0, 0.0, True, True, 0),
]


def clean_deals(spark):
    df = spark.createDataFrame(
        DEALS,
        "item_id string, name string, deal_stage string, deal_status string, sector string, deal_value double, "
        "closure_probability string, close_date timestamp, owner_code string",
    )
    return df.select(
        "*",
        F.lit(D(2025, 1, 1)).alias("created_date"),
        F.lit(D(2025, 1, 1)).alias("created_at"),
        F.lit(D(2025, 3, 31)).alias("updated_at"),
    )


def clean_orders(spark):
    df = spark.createDataFrame(
        ORDERS,
        "item_id string, name string, execution_status string, billing_status string, invoice_status string, "
        "sector string, probable_end_date timestamp, data_delivery_date timestamp, amount_excl_gst double, "
        "billed_excl_gst double, collected_amount double, amount_receivable double, is_complete boolean, "
        "is_on_time boolean, delay_days long",
    )
    return df.withColumn("revenue", F.col("amount_excl_gst")).withColumn("status", F.col("execution_status"))
