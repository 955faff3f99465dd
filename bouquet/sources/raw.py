"""Declared schemas of the five raw tables and their Parquet readers.

Every column is read as nullable: constraints such as "event_id is never
null" are checked by the data-quality jobs, not enforced on read.  Times are
epoch milliseconds in ``BIGINT`` and money is ``DECIMAL(18,2)``.

Readers always apply the declared schema, so a file written with a wider or
narrower type is cast by the Parquet reader rather than changing every
downstream plan, and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEBSITE_EVENTS = "raw_website_events"
ORDERS = "raw_flower_orders"
CUSTOMERS = "raw_customers"
ADDRESSES = "raw_addresses"
CAMPAIGN_EVENTS = "raw_marketing_campaign_events"

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    WEBSITE_EVENTS: _schema(
        ("event_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("event_time", T.LongType()),
        ("event_name", T.StringType()),
        ("event_value", MONEY),
        ("additional_details", T.StringType()),
        ("platform", T.StringType()),
        ("campaign_id", T.LongType()),
    ),
    ORDERS: _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_time", T.LongType()),
        ("order_value", MONEY),
        ("flowers_amount", MONEY),
        ("vase_amount", MONEY),
        ("chocolate_amount", MONEY),
        ("delivery_id", T.LongType()),
        ("platform", T.StringType()),
    ),
    CUSTOMERS: _schema(
        ("id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("gender", T.StringType()),
        ("address_id", T.LongType()),
    ),
    ADDRESSES: _schema(
        ("address_id", T.LongType()),
        ("full_address", T.StringType()),
        ("state", T.StringType()),
        ("city", T.StringType()),
    ),
    CAMPAIGN_EVENTS: _schema(
        ("event_id", T.LongType()),
        ("campaign_id", T.LongType()),
        ("campaign_name", T.StringType()),
        ("c_name", T.StringType()),
        ("event_time", T.LongType()),
        ("cost", MONEY),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table: one Parquet file or folder per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


class RawTables:
    """The five raw inputs as lazy DataFrames.

    Tables given by name are used as they are; with :meth:`load`, each is
    opened when first asked for, so a job needs only the tables it reads.
    """

    def __init__(self, **tables: DataFrame):
        self.__dict__.update(tables)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        tables = cls()
        tables._open = partial(read_raw, spark, base_dir)
        return tables

    @cached_property
    def website_events(self) -> DataFrame:
        return self._open(WEBSITE_EVENTS)

    @cached_property
    def orders(self) -> DataFrame:
        return self._open(ORDERS)

    @cached_property
    def customers(self) -> DataFrame:
        return self._open(CUSTOMERS)

    @cached_property
    def addresses(self) -> DataFrame:
        return self._open(ADDRESSES)

    @cached_property
    def campaign_events(self) -> DataFrame:
        return self._open(CAMPAIGN_EVENTS)
