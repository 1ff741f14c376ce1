"""Expected record schemas for the sales and inventory feeds."""

from __future__ import annotations

PAYLOAD_SCHEMA = "struct<items: array<struct<price: double, qty: bigint, sku: string>>, total: double, payment_method: string>"
BASKET_RECORD_SCHEMA = f"transaction_id string, customer_id string, store_id string, timestamp string, payload {PAYLOAD_SCHEMA}"
COUNT_RECORD_SCHEMA = "snapshot_time string, store_id string, sku string, stock_level bigint, status string"
RECORD_SCHEMAS = {"sales": BASKET_RECORD_SCHEMA, "inventory": COUNT_RECORD_SCHEMA}
ENTITIES = tuple(RECORD_SCHEMAS)


def validate_entity(entity: str) -> str:
    if entity not in ENTITIES:
        raise ValueError(
            f"Unknown entity {entity!r}; choose from {', '.join(ENTITIES)}"
        )
    return entity
