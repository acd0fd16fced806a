from collections import Counter
from statistics import fmean

from tests.brute_force import designs as d
from tests.brute_force import values as v
from tests.brute_force.releases import build_proposal


def load_orders(tables):
    return d.load(v.waiting(tables), "orders")


def load_users(tables):
    return d.load(v.waiting(tables), "users")


def load_feedback(tables):
    return d.load(v.waiting(tables), "feedback")


def load_all_append(tables):
    for entity in d.ENTITY_NAMES:
        live_count = len(d.get_live_rows(tables, entity))
        loaded_ids = {row[0] for row in d.load(v.waiting(tables), entity)}
        failed_count = sum(entity in d.routes(row) for row in v.waiting(tables)) - len(
            loaded_ids
        )
        yield f"dev_{entity}", live_count, len(loaded_ids), failed_count, len(
            loaded_ids & d.live_ids(tables, entity)
        ), live_count + len(loaded_ids)


def entity_extract(tables):
    for entity, columns in d.get_spec_by_entity(tables).items():
        yield from d.unpivot_to_cells(entity, columns, d.extract_rows(tables, columns))


def insert_ignore_users(tables):
    seen_emails = {row.email for row in tables["prod_users"]}
    yield from ((*row.values(), "existing") for row in d.get_live_rows(tables, "users"))
    for row in load_users(tables):
        if row[2] not in seen_emails:
            seen_emails.add(row[2])
            yield *row, "inserted"


def load_repair(tables):
    columns = d.get_spec_by_entity(tables).get("orders", [])
    for row in v.waiting(tables):
        keys = {column.column_name: d.source_key(row, column) for column in columns}
        is_castable = not any(
            v.is_bad(v.key_text(row, keys.get(name)))
            for name in ("quantity", "price_cents")
        )
        if d.matches_table(row, columns) and is_castable:
            cells = (
                d.read_as(row, keys.get(name), d.get_live_type(name))
                for name in d.get_live_columns("orders")
            )
            yield row.id, row.object_name, *cells


def _build_evolved_rows(tables, entity, new_columns, wide=()):
    live_ids = d.live_ids(tables, entity)
    yield from (
        (*row.values(), *(None for _ in new_columns.split()))
        for row in d.get_live_rows(tables, entity)
    )
    yield from (
        row
        for row in d.load(v.waiting(tables), entity, new_columns, wide)
        if row[0] not in live_ids
    )


def evolve_orders(tables):
    new_columns = """customer order_date currency discount_code gift_message tax_included po_number
        requested_ship_date fulfillment_region vat_id contract_id incoterms forwarder_ref billing_period
        auto_renew"""
    return _build_evolved_rows(tables, "orders", new_columns, wide=["price_cents"])


def evolve_users(tables):
    new_columns = """phone locale job_title marketing_opt_in timezone employee_count linkedin_url
        country_code department cost_center manager_email preferred_language sso_provider trial_ends"""
    return _build_evolved_rows(tables, "users", new_columns)


def evolve_feedback(tables):
    new_columns = "category nps session_id sentiment helpdesk_ticket page_url browser region feature_flags"
    return _build_evolved_rows(tables, "feedback", new_columns)


def _build_model_rows(tables, selectors, sources):
    """Yield a model's rows. Source 'a|b' coalesces to the first non-empty value, and 'a?b' to the first non-null."""

    def extract_value(row, source):
        if source in d.JSON_COLUMNS or source in d.INTEGER_COLUMNS:
            return d.read_as(row, source, d.get_live_type(source))
        texts = [v.key_text(row, key) for key in source.replace("?", "|").split("|")]
        return (
            next(
                (text for text in texts if text or ("?" in source and text == "")), None
            )
            or None
        )

    for row in v.filter_by_status(tables, *v.UNPROCESSED_STATUSES, "accepted"):
        raw_integers = [
            v.key_text(row, source)
            for source in sources.split()
            if source in d.INTEGER_COLUMNS
        ]
        if v.has_any(row, selectors) and all(
            n is None or v.integer(n) is not None for n in raw_integers
        ):
            yield row.id, row.object_name, *(
                extract_value(row, source) for source in sources.split()
            )


def model_orders(tables):
    keys = "customer_email ordered_at order_date"
    return _build_model_rows(tables, keys, f"{keys} price_cents quantity item items")


def model_users(tables):
    sources = "email|email_address name|full_name plan company signed_up age tags referral_code"
    return _build_model_rows(tables, "email email_address", sources)


def model_feedback(tables):
    keys = "rating score comment feedback"
    return _build_model_rows(tables, keys, f"user?email submitted_at timestamp {keys}")


def models_rebuild(tables):
    models = {
        "dev_orders": (model_orders, "customer_email ordered_at order_date", 9),
        "dev_users": (model_users, "email email_address", 10),
        "dev_feedback": (model_feedback, "rating score comment feedback", 9),
    }
    for name, (model, selectors, column_count) in models.items():
        matched = sum(
            v.has_any(row, selectors)
            for row in v.filter_by_status(tables, *v.UNPROCESSED_STATUSES, "accepted")
        )
        written = len(list(model(tables)))
        yield name, matched, matched - written, written, column_count, (
            "SUCCESS" if matched == written else "FAILED"
        )


def sql_model(tables):
    orders_by_email = v.group(tables["prod_orders"], lambda row: row.customer_email)
    feedback_by_email = v.group(tables["prod_feedback"], lambda row: row.email)
    pending_counts = Counter(
        v.key_text(row, "customer_email")
        for row in v.filter_by_status(tables, "pending")
    )
    for email in {row.email for row in tables["prod_users"] if row.email}:
        prices = [
            row.price_cents
            for row in orders_by_email[email]
            if row.price_cents is not None
        ]
        ratings = [
            row.rating for row in feedback_by_email[email] if row.rating is not None
        ]
        total_spend = sum(prices) if prices else None
        avg_rating = fmean(ratings) if ratings else None
        yield email, len(
            orders_by_email[email]
        ), total_spend, avg_rating, pending_counts[email]


def models_discovered(tables):
    for table, (rows, columns) in build_proposal(tables).items():
        for row, (name, dtype, _, key) in (
            (row, column) for row in rows for column in columns
        ):
            if text := v.key_text(row, key):
                text = str(int(text)) if dtype in ("integer", "bigint") else text
                value = (
                    (None, v.key_json(row, key)) if dtype == "json" else (text, None)
                )
                yield f"dev_{table}", row.id, row.object_name, name, dtype, *value
