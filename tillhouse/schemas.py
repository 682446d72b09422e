"""Schemas of the shop's exports: columns in file order and the types they are cast to."""

from collections.abc import Iterable

CUSTOMER = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "username": "string",
    "email": "string",
    "gender": "string",
    "birthdate": "date",
    "device_type": "string",
    "device_id": "string",
    "device_version": "string",
    "home_location_lat": "double",
    "home_location_long": "double",
    "home_location": "string",
    "home_country": "string",
    "first_join_date": "date",
}

PRODUCT = {
    "id": "bigint",
    "gender": "string",
    "masterCategory": "string",
    "subCategory": "string",
    "articleType": "string",
    "baseColour": "string",
    "season": "string",
    "year": "int",
    "usage": "string",
    "productDisplayName": "string",
}

TRANSACTIONS = {
    "created_at": "timestamp",
    "customer_id": "bigint",
    "booking_id": "string",
    "session_id": "string",
    "product_metadata": "string",
    "payment_method": "string",
    "payment_status": "string",
    "promo_amount": "double",
    "promo_code": "string",
    "shipment_fee": "double",
    "shipment_date_limit": "timestamp",
    "shipment_location_lat": "double",
    "shipment_location_long": "double",
    "total_amount": "double",
}

# Schema of one element of the JSON array in product_metadata.
BASKET_ITEM_SCHEMA = "struct<product_id: bigint, quantity: int, item_price: bigint>"

# Statuses are matched exactly; any other spelling is neither paid nor failed.
PAYMENT_SUCCESS_FILTER = "payment_status = 'Success'"
PAYMENT_FAILED_FILTER = "payment_status = 'Failed'"


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


_DELIVERY_METADATA_SCHEMA = "update_id bigint, delivered_at timestamp"

# The stored schema of each export, before cleaning.
EXPORT_SCHEMAS = {
    "raw_customer": _build_string_schema(CUSTOMER),
    "raw_product": _build_string_schema(PRODUCT),
    "raw_transactions": _build_string_schema(TRANSACTIONS),
    "customer_updates": f"{_DELIVERY_METADATA_SCHEMA}, {_build_string_schema(CUSTOMER)}",
    "transaction_updates": f"{_DELIVERY_METADATA_SCHEMA}, {_build_string_schema(TRANSACTIONS)}",
    "product_feed": "file_name string, line_no bigint, line_text string",
}
