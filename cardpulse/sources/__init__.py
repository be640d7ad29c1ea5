"""Sources and sinks: typed readers for the payment tables and table writers."""

from cardpulse.sources.readers import (
    CARD_BINS_SCHEMA,
    ISSUER_MATRIX_SCHEMA,
    LOANS_SCHEMA,
    PAYMENT_EVENTS_SCHEMA,
    PROCESSOR_POLICY_SCHEMA,
    ROUTING_SCENARIOS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    conform,
    read_card_bins,
    read_issuer_matrix,
    read_loans,
    read_payment_events,
    read_processor_policy,
    read_routing_scenarios,
    read_table,
    read_transactions,
    schema_ddl,
    source_row_counts,
)
from cardpulse.sources.tables import (
    dataset_key,
    file_fingerprint,
    marker_matches,
    output_path,
    shared_work_dir,
    stored_once,
    write_and_reload,
    write_marker,
    write_table,
)

__all__ = [
    "CARD_BINS_SCHEMA",
    "ISSUER_MATRIX_SCHEMA",
    "LOANS_SCHEMA",
    "PAYMENT_EVENTS_SCHEMA",
    "PROCESSOR_POLICY_SCHEMA",
    "ROUTING_SCENARIOS_SCHEMA",
    "TRANSACTIONS_SCHEMA",
    "conform",
    "dataset_key",
    "file_fingerprint",
    "marker_matches",
    "output_path",
    "read_card_bins",
    "read_issuer_matrix",
    "read_loans",
    "read_payment_events",
    "read_processor_policy",
    "read_routing_scenarios",
    "read_table",
    "read_transactions",
    "schema_ddl",
    "shared_work_dir",
    "stored_once",
    "source_row_counts",
    "write_and_reload",
    "write_marker",
    "write_table",
]
