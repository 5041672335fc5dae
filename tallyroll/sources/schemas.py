"""Declared schemas of the extract and the clean order-line table.

Nothing is inferred: readers apply these, so a drifting file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()

# The raw extract as exported: dates are text, nullable integers arrive as
# doubles, and the three derived money columns come last.
RAW_SCHEMA = T.StructType([
    T.StructField("order_id", _S), T.StructField("order_date", _S),
    T.StructField("ship_date", _S), T.StructField("customer_id", _S),
    T.StructField("customer_name", _S), T.StructField("customer_segment", _S),
    T.StructField("gender", _S), T.StructField("age", _D),
    T.StructField("city", _S), T.StructField("state", _S),
    T.StructField("region", _S), T.StructField("product_id", _S),
    T.StructField("product_name", _S), T.StructField("category", _S),
    T.StructField("sub_category", _S), T.StructField("brand", _S),
    T.StructField("quantity", T.LongType()), T.StructField("unit_price", _D),
    T.StructField("discount", _D), T.StructField("cost_price", _D),
    T.StructField("payment_method", _S), T.StructField("shipping_mode", _S),
    T.StructField("delivery_days", _D), T.StructField("returned", _S),
    T.StructField("sales", _D), T.StructField("profit", _D),
    T.StructField("profit_margin", _S),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)

# The clean, typed order-line table the reports read.
CLEAN_SCHEMA = T.StructType([
    T.StructField("order_id", _S), T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()), T.StructField("customer_id", _S),
    T.StructField("customer_name", _S), T.StructField("customer_segment", _S),
    T.StructField("gender", _S), T.StructField("age", T.IntegerType()),
    T.StructField("city", _S), T.StructField("state", _S),
    T.StructField("region", _S), T.StructField("product_id", _S),
    T.StructField("product_name", _S), T.StructField("category", _S),
    T.StructField("sub_category", _S), T.StructField("brand", _S),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", MONEY),
    T.StructField("discount", RATE), T.StructField("cost_price", MONEY),
    T.StructField("sales", MONEY), T.StructField("profit", MONEY),
    T.StructField("profit_margin", _D), T.StructField("payment_method", _S),
    T.StructField("shipping_mode", _S), T.StructField("delivery_days", T.IntegerType()),
    T.StructField("returned", _S),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# The line key: order, product, customer and order date identify a line.
LINE_KEY = ["order_id", "product_id", "customer_id", "order_date"]
