"""Test that every input order is either accepted or quarantined."""

from tests.support import assert_rows, make_basket, make_export_df
from tillhouse import schemas
from tillhouse.quality.quarantine import RULES, load_with_quarantine

VALID_ORDER = {
    "booking_id": "good",
    "customer_id": "1",
    "created_at": "2025-01-01T00:00:00Z",
    "total_amount": "0",
    "product_metadata": make_basket((1, 0, 0), (2, 1, 5)),
}
# One synthetic violation per rule. Each also fails a later rule, which must not be the reported reason.
INVALID_OVERRIDES = [
    {"booking_id": "", "customer_id": None},
    {"customer_id": "#1", "created_at": None},
    {"created_at": "soon", "total_amount": None},
    {"total_amount": "NaN", "product_metadata": None},
    {"product_metadata": "[{'quantity': -1"},
    {"product_metadata": make_basket((1, -1, 5), (2, None, 5))},
    {"product_metadata": make_basket((1, 1, 5), (2, 1, -5))},
]


def test_load_accepts_or_quarantines_each_order_and_is_idempotent(spark, warehouse):
    raw_df = make_export_df(
        spark,
        "raw_transactions",
        [
            VALID_ORDER,
            VALID_ORDER,
            *(VALID_ORDER | override for override in INVALID_OVERRIDES),
        ],
    )
    for _ in range(2):
        rejected_df = load_with_quarantine(warehouse, raw_df)
    expected = [
        (*map((VALID_ORDER | override).get, schemas.TRANSACTIONS), reason)
        for override, reason in zip(INVALID_OVERRIDES, RULES, strict=True)
    ]
    assert_rows(rejected_df, expected)
    accepted_df = warehouse.published("silver", "transactions")
    assert_rows(
        accepted_df.groupBy("transaction_id").count().select("count"), [(2,), (2,)]
    )
