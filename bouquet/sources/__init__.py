"""Schemas and readers for the shop's raw tables."""

from bouquet.sources.raw import (
    ADDRESSES,
    CAMPAIGN_EVENTS,
    CUSTOMERS,
    ORDERS,
    RAW_SCHEMAS,
    WEBSITE_EVENTS,
    RawTables,
    read_raw,
    table_path,
)

__all__ = [
    "ADDRESSES",
    "CAMPAIGN_EVENTS",
    "CUSTOMERS",
    "ORDERS",
    "RAW_SCHEMAS",
    "WEBSITE_EVENTS",
    "RawTables",
    "read_raw",
    "table_path",
]
