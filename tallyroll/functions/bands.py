"""Banding rules for ages, discounts and delivery times.

Two families exist on purpose. The report bands (``*_report_band``) put every
value into some band, the ends absorbing out-of-range values. The feature
bands (``*_feature_band``) are right-closed intervals and give null outside
them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report age bands: under 25, the three closed decades, and 55 or older.
AGE_BAND_LABELS = ["18-24", "25-34", "35-44", "45-54", "55+"]

# Feature age bins, right-closed: (0,24], (24,34], (34,44], (44,54], (54,100].
AGE_BIN_EDGES = [0, 24, 34, 44, 54, 100]

# Discount bands and their right-closed feature bins:
# (-0.01,0], (0,0.10], (0.10,0.20], (0.20,1].
DISCOUNT_BAND_LABELS = ["No Discount", "1-10%", "11-20%", "20%+"]
DISCOUNT_BIN_EDGES = ["-0.01", "0", "0.10", "0.20", "1"]

# Delivery-time buckets, upper bounds in days: 2, 5, 8, then the rest.
DELIVERY_BUCKET_LABELS = ["0-2 days", "3-5 days", "6-8 days", "9+ days"]
DELIVERY_BUCKET_LIMITS = [2, 5, 8]


def _dec(v: str) -> Column:
    return F.lit(v).cast("decimal(5,4)")


def age_report_band(age: str = "age") -> Column:
    a = F.col(age)
    return (F.when(a < 25, AGE_BAND_LABELS[0])
            .when(a.between(25, 34), AGE_BAND_LABELS[1])
            .when(a.between(35, 44), AGE_BAND_LABELS[2])
            .when(a.between(45, 54), AGE_BAND_LABELS[3])
            .otherwise(AGE_BAND_LABELS[4]))


def age_feature_band(age: str = "age") -> Column:
    a = F.col(age)
    out = None
    for lo, hi, label in zip(AGE_BIN_EDGES[:-1], AGE_BIN_EDGES[1:], AGE_BAND_LABELS):
        cond = (a > lo) & (a <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def discount_report_band(discount: str = "discount") -> Column:
    d = F.col(discount)
    return (F.when(d == _dec("0"), DISCOUNT_BAND_LABELS[0])
            .when(d <= _dec("0.10"), DISCOUNT_BAND_LABELS[1])
            .when(d <= _dec("0.20"), DISCOUNT_BAND_LABELS[2])
            .otherwise(DISCOUNT_BAND_LABELS[3]))


def discount_feature_band(discount: str = "discount") -> Column:
    d = F.col(discount)
    out = None
    for lo, hi, label in zip(DISCOUNT_BIN_EDGES[:-1], DISCOUNT_BIN_EDGES[1:],
                             DISCOUNT_BAND_LABELS):
        cond = (d > _dec(lo)) & (d <= _dec(hi))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def discount_band_order(band: str = "discount_band") -> Column:
    """Sort key of a discount band label, lowest discount first."""
    b = F.col(band)
    out = None
    for i, label in enumerate(DISCOUNT_BAND_LABELS):
        out = F.when(b == label, i) if out is None else out.when(b == label, i)
    return out


def delivery_bucket(days: str = "delivery_days") -> Column:
    d = F.col(days)
    out = None
    for limit, label in zip(DELIVERY_BUCKET_LIMITS, DELIVERY_BUCKET_LABELS):
        out = F.when(d <= limit, label) if out is None else out.when(d <= limit, label)
    return out.otherwise(DELIVERY_BUCKET_LABELS[-1])
