"""Declared column types of the four enforcement tables.

Sources are read with these schemas so that every job sees the same types no
matter how the files were produced.  Money and lag columns are exact decimals;
counts produced by the jobs are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PARKING = _schema(
    ("summons_number", LongType()),
    ("issued_at", TimestampType()),
    ("borough", StringType()),
    ("time_period", StringType()),
    ("violation_description", StringType()),
    ("calculated_fine", MONEY),
    ("is_high_value", BooleanType()),
    ("violation_precinct", StringType()),
    ("vehicle_make", StringType()),
    ("vehicle_year", StringType()),
    ("registration_state", StringType()),
    ("house_number", StringType()),
    ("street_name", StringType()),
)

HOUSING = _schema(
    ("violationid", LongType()),
    ("buildingid", StringType()),
    ("registrationid", StringType()),
    ("boro", StringType()),
    ("housenumber", StringType()),
    ("streetname", StringType()),
    ("zip", StringType()),
    ("class", StringType()),
    ("inspectiondate", TimestampType()),
    ("currentstatus", StringType()),
    ("rentimpairing", StringType()),
    ("violation_category", StringType()),
    ("novdescription", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

DOB = _schema(
    ("isn_dob_bis_viol", LongType()),
    ("issue_date", TimestampType()),
    ("borough", StringType()),
    ("violation_type", StringType()),
    ("violation_status", StringType()),
    ("days_lag", MONEY),
    ("house_number", StringType()),
    ("street", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

DOB_SAFETY = _schema(
    ("safety_id", LongType()),
    ("bin", StringType()),
    ("borough", StringType()),
    ("zip_code", StringType()),
    ("violation_type", StringType()),
    ("violation_status", StringType()),
    ("violation_issue_date", TimestampType()),
)

PARKING_TABLE = "parking_violations"
HOUSING_TABLE = "housing_violations"
DOB_TABLE = "dob_violations"
DOB_SAFETY_TABLE = "dob_safety_violations"

TABLE_SCHEMAS: dict[str, StructType] = {
    PARKING_TABLE: PARKING,
    HOUSING_TABLE: HOUSING,
    DOB_TABLE: DOB,
    DOB_SAFETY_TABLE: DOB_SAFETY,
}

# House number and street columns of each table that carries an address.
ADDRESS_COLUMNS: dict[str, tuple[str, str]] = {
    PARKING_TABLE: ("house_number", "street_name"),
    HOUSING_TABLE: ("housenumber", "streetname"),
    DOB_TABLE: ("house_number", "street"),
}
