"""Row-level and per-file operators: filters, stamps, the profile and the load audit."""

from lakeload.operators.audit import (
    FAILED,
    LOADED,
    NO_DATA,
    feed_gaps,
    file_status,
    load_audit,
    load_history,
    pending_files,
    quarantine_summary,
    run_status,
    select_period_winners,
)
from lakeload.operators.listening import profile_coverage, shareable_profile, styles_by_age
from lakeload.operators.persons import contact_book, current_persons, lost_persons, person_history, year_in_review
from lakeload.operators.profile import (
    DEFAULT_BANDS,
    HIGH_BAND_LABEL,
    LOW_BAND_LABEL,
    NO_BAND_LABEL,
    Bands,
    all_years_profile,
    band_of,
    join_user_activity,
    label_bands,
    order_profile,
    profile_changes,
    profile_changes_since,
    profile_rows,
    totals_by_category,
    touched_years,
    yearly_profile,
)
from lakeload.operators.records import (
    filter_equals,
    filter_year,
    invalid_rows,
    project_columns,
    valid_rows,
)
from lakeload.operators.stamps import (
    DATE_KEY_FORMATS,
    partition_from_path,
    stamp_date_keys,
    stamp_load_time,
)

__all__ = [
    "DATE_KEY_FORMATS",
    "DEFAULT_BANDS",
    "FAILED",
    "HIGH_BAND_LABEL",
    "LOADED",
    "LOW_BAND_LABEL",
    "NO_BAND_LABEL",
    "NO_DATA",
    "Bands",
    "all_years_profile",
    "band_of",
    "contact_book",
    "current_persons",
    "feed_gaps",
    "file_status",
    "filter_equals",
    "filter_year",
    "invalid_rows",
    "join_user_activity",
    "label_bands",
    "load_audit",
    "load_history",
    "lost_persons",
    "order_profile",
    "profile_changes",
    "profile_changes_since",
    "partition_from_path",
    "pending_files",
    "person_history",
    "quarantine_summary",
    "profile_coverage",
    "profile_rows",
    "project_columns",
    "run_status",
    "select_period_winners",
    "shareable_profile",
    "stamp_date_keys",
    "stamp_load_time",
    "styles_by_age",
    "totals_by_category",
    "touched_years",
    "valid_rows",
    "year_in_review",
    "yearly_profile",
]
