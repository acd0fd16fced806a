"""Static table schemas. Entity table schemas are derived from their table designs."""

# Composite key of an uploaded object. Object names are unique only within a bucket.
OBJECT_KEY_COLUMNS = ["bucket", "object_name"]
# Re-uploading an object under the same name counts as a new upload.
UPLOAD_KEY_COLUMNS = [*OBJECT_KEY_COLUMNS, "updated_at"]

_INGEST_METADATA_SCHEMA = (
    "id bigint, bucket string, object_name string, received_at timestamp, status string"
)

STAGING_SCHEMA = f"{_INGEST_METADATA_SCHEMA}, raw_payload string"
# The warehouse staging table also stores parsing metadata for each upload.
BUFFER_SCHEMA = f"{_INGEST_METADATA_SCHEMA}, size_bytes bigint, is_json boolean, payload_type string, raw_payload string"
OBJECTS = "bucket string, object_name string, updated_at timestamp, content binary"
ENVELOPES_SCHEMA = "delivery_id bigint, delivered_at timestamp, body string"
MARKS_SCHEMA = "staging_id bigint, mark string"
LABELS_SCHEMA = "staging_id bigint, entity string, is_test boolean"
SPEC_SCHEMA = """entity string, column_name string, column_no int, column_type string, source_keys array<string>,
    is_selector boolean, is_required boolean"""
