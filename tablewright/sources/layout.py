"""Warehouse table names and prefixes."""

STAGING_TABLE = "staging_raw"

LIVE_PREFIX = "prod_"
PROPOSED_PREFIX = "dev_"
MODEL_PREFIX = "model_"
QUARANTINE_PREFIX = "quarantine_"
CHILD_PREFIX = "child_"
LEARNED_PREFIX = "learned_"
ORIGINAL_PREFIX = "original_of_"
SCRATCH_PREFIXES = ("_migrate_", "_inject_")

STAGED_OBJECTS = "staged_objects"
INVALID_ENVELOPES = "invalid_envelopes"
MISSING_OBJECTS = "missing_objects"
UNCLEARED_OBJECTS = "uncleared_objects"
OBJECT_STATES = "object_states"
LEFTOVER_OBJECTS = "leftover_objects"
UNANNOUNCED_OBJECTS = "unannounced_objects"
NOTIFICATIONS = "notifications"

CYCLE_CLAIMS = "cycle_claims"
CYCLE_VERDICTS = "cycle_verdicts"
CYCLE_REPORTS = "cycle_reports"
CYCLE_DESIGNS = "cycle_designs"
BATCH_REPORTS = "batch_reports"
RETRY_OUTCOMES = "retry_outcomes"
SCHEMA_PROPOSAL = "schema_proposal"
KEY_NAMES = "key_names"
OVERFLOW_VALUES = "overflow_values"
PROPOSAL_REVIEW = "proposal_review"
RELEASE_SUMMARIES = "release_summaries"
BACKFILL_CAST_FAILURES = "backfill_misfits"

ORDER_LINES = "order_lines"
REJECTED_ROWS = "rejected_rows"
DRIFT_ALERTS = "drift_alerts"
CLUSTER_PROFILES = "cluster_profiles"
RECORD_CLUSTERS = "record_clusters"

SQL_MODELS = "sql_models"
NESTING_DESIGN = "nesting_design"
DRAFT_COLUMNS = "draft_columns"
DRAFT_ROUTES = "draft_routes"
