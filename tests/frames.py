"""Small hand-built inputs with the declared table schemas."""

from decimal import Decimal

from citylens.schema import DOB, DOB_SAFETY, HOUSING, PARKING


def frame(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; missing columns are NULL."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def parking(spark, rows):
    return frame(spark, PARKING, rows)


def housing(spark, rows):
    return frame(spark, HOUSING, rows)


def dob(spark, rows):
    return frame(spark, DOB, rows)


def safety(spark, rows):
    return frame(spark, DOB_SAFETY, rows)


def money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))
