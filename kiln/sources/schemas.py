"""Declared schemas of the raw tables, so scans never infer types."""

from pyspark.sql import types as T

FUND_PRICES = T.StructType([
    T.StructField("fund_symbol", T.StringType()),
    T.StructField("price_date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

PRICE_TABLE = T.StructType([
    T.StructField("fund_symbol", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

PASSENGERS = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
])

TELCO_TEXT = [
    "customer_id", "gender", "partner", "dependents", "phone_service", "multiple_lines",
    "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "contract", "paperless_billing",
    "payment_method",
]

TELCO_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", T.IntegerType()),
    T.StructField("partner", T.StringType()),
    T.StructField("dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("phone_service", T.StringType()),
    T.StructField("multiple_lines", T.StringType()),
    T.StructField("internet_service", T.StringType()),
    T.StructField("online_security", T.StringType()),
    T.StructField("online_backup", T.StringType()),
    T.StructField("device_protection", T.StringType()),
    T.StructField("tech_support", T.StringType()),
    T.StructField("streaming_tv", T.StringType()),
    T.StructField("streaming_movies", T.StringType()),
    T.StructField("contract", T.StringType()),
    T.StructField("paperless_billing", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("monthly_charges", T.DoubleType()),
    T.StructField("total_charges", T.StringType()),
    T.StructField("churn", T.StringType()),
])

TRAINING_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

DECLARED = {
    "fund_prices": FUND_PRICES,
    "passengers": PASSENGERS,
    "telco_customers": TELCO_CUSTOMERS,
    "training_log": TRAINING_LOG,
}
