"""Built-in designs for orders, users and feedback.

*Loads* append unprocessed rows and preserve source values. *Models* are fully rebuilt, convert '' to
NULL and coalesce renamed keys. *Evolved* designs extend the loads with fields that appeared later.
The row filters overlap intentionally: any payload with an `email` is routed to both users and feedback.
"""

from __future__ import annotations

from tablewright.plans.design import (
    BIGINT,
    INTEGER,
    JSON,
    TEXT,
    ColumnDesign,
    Precedence,
    TableDesign,
)

# Built-in column types. Columns not listed here default to text.
COLUMN_TYPES = {
    "age": INTEGER,
    "employee_count": INTEGER,
    "nps": INTEGER,
    "price_cents": INTEGER,
    "quantity": INTEGER,
    "rating": INTEGER,
    "feature_flags": JSON,
    "items": JSON,
    "tags": JSON,
}


def _columns(names: str, precedence: Precedence) -> tuple[ColumnDesign, ...]:
    return tuple(
        ColumnDesign(name, COLUMN_TYPES.get(name, TEXT), (name,), precedence)
        for name in names.split()
    )


def _make_passthrough_columns(names: str) -> tuple[ColumnDesign, ...]:
    """Build columns that read the source key of the same name unchanged."""
    return _columns(names, Precedence.PRESENT)


def _make_non_empty_columns(names: str) -> tuple[ColumnDesign, ...]:
    """Build columns that read the source key of the same name, converting '' to NULL."""
    return _columns(names, Precedence.NON_EMPTY)


ORDERS_LOAD = TableDesign(
    "orders",
    (
        ColumnDesign(
            "customer_email",
            TEXT,
            ("customer_email",),
            Precedence.PRESENT,
            required=True,
        ),
        *_make_passthrough_columns("item quantity price_cents ordered_at notes items"),
    ),
    selector_keys=("item", "items", "customer_email", "customer"),
)
USERS_LOAD = TableDesign(
    "users",
    (
        ColumnDesign("email", TEXT, ("email_address", "email"), required=True),
        *_make_passthrough_columns(
            "name full_name plan signed_up signup_date age company referral_code tags"
        ),
    ),
    selector_keys=("name", "full_name", "email", "email_address", "plan"),
)
FEEDBACK_LOAD = TableDesign(
    "feedback",
    (
        ColumnDesign("email", TEXT, ("user", "email"), required=True),
        *_make_passthrough_columns(
            "user rating score comment feedback submitted_at timestamp"
        ),
    ),
    selector_keys=("user", "email", "rating", "score", "comment", "feedback"),
)
LOADS = (ORDERS_LOAD, USERS_LOAD, FEEDBACK_LOAD)

ORDERS_MODEL = TableDesign(
    "orders",
    (
        *_make_non_empty_columns("customer_email ordered_at order_date"),
        *_make_passthrough_columns("price_cents quantity"),
        *_make_non_empty_columns("item"),
        *_make_passthrough_columns("items"),
    ),
    selector_keys=("customer_email", "ordered_at", "order_date"),
    match_bare_names=True,
    strict_integers=True,
)
USERS_MODEL = TableDesign(
    "users",
    (
        ColumnDesign("email", TEXT, ("email", "email_address")),
        ColumnDesign("full_name", TEXT, ("name", "full_name")),
        *_make_non_empty_columns("plan company"),
        ColumnDesign("signup_date", TEXT, ("signed_up",)),
        *_make_passthrough_columns("age tags"),
        *_make_non_empty_columns("referral_code"),
    ),
    selector_keys=("email", "email_address"),
    match_bare_names=True,
    strict_integers=True,
)
FEEDBACK_MODEL = TableDesign(
    "feedback",
    (
        ColumnDesign("email", TEXT, ("user", "email"), Precedence.NON_NULL),
        *_make_non_empty_columns("submitted_at timestamp"),
        *_make_passthrough_columns("rating"),
        *_make_non_empty_columns("score comment feedback"),
    ),
    selector_keys=("rating", "score", "comment", "feedback"),
    match_bare_names=True,
    strict_integers=True,
)
MODELS = (ORDERS_MODEL, USERS_MODEL, FEEDBACK_MODEL)

ORDERS_EVOLVED_LOAD = ORDERS_LOAD.with_columns(
    ColumnDesign("price_cents", BIGINT, ("price_cents",)),
    *_make_passthrough_columns(
        """customer order_date currency discount_code gift_message tax_included po_number
        requested_ship_date fulfillment_region vat_id contract_id incoterms forwarder_ref
        billing_period auto_renew"""
    ),
)
USERS_EVOLVED_LOAD = USERS_LOAD.with_columns(
    *_make_passthrough_columns(
        """phone locale job_title marketing_opt_in timezone employee_count linkedin_url country_code
        department cost_center manager_email preferred_language sso_provider trial_ends"""
    )
)
FEEDBACK_EVOLVED_LOAD = FEEDBACK_LOAD.with_columns(
    *_make_passthrough_columns(
        "category nps session_id sentiment helpdesk_ticket page_url browser region feature_flags"
    )
)

# The email address column of each built-in table.
EMAIL_COLUMNS = {"orders": "customer_email", "users": "email", "feedback": "email"}
# Payload keys that the loads cast to integers, and keys that contain free-text dates.
INTEGER_KEYS = ("quantity", "price_cents", "age", "rating")
DATE_KEYS = (
    "signed_up",
    "signup_date",
    "ordered_at",
    "order_date",
    "submitted_at",
    "timestamp",
)
