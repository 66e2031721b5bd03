"""Source columns of the contract register and their mapping to the staging schema."""

from __future__ import annotations

from worksledger.operators.fields import Field, FieldKind

# Source columns in staging order, with the staged name for those that are renamed.
FIELDS = (
    Field("contract_id", FieldKind.TEXT),
    Field("contract_name", FieldKind.TEXT),
    Field("description", FieldKind.TEXT),
    Field("category", FieldKind.TEXT),
    Field("infra_type", FieldKind.TEXT),
    Field("status", FieldKind.TEXT),
    Field("status_1", FieldKind.TEXT, "procurement_status_code"),
    Field("nys_reason", FieldKind.TEXT),
    Field("region", FieldKind.TEXT),
    Field("province", FieldKind.TEXT, "implementing_office"),
    Field("infra_year", FieldKind.INTEGER),
    Field("program_name", FieldKind.TEXT),
    Field("source_of_funds", FieldKind.TEXT),
    Field("funding_instrument", FieldKind.TEXT),
    Field("budget", FieldKind.NUMBER, "budget_php"),
    Field("abc", FieldKind.NUMBER, "abc_php"),
    Field("award_amount", FieldKind.NUMBER, "award_amount_php"),
    Field("amount_paid", FieldKind.NUMBER, "amount_paid_php"),
    Field("progress", FieldKind.NUMBER, "progress_pct"),
    Field("start_date", FieldKind.DATE),
    Field("completion_date", FieldKind.DATE),
    Field("contract_effectivity_date", FieldKind.DATE),
    Field("expiry_date", FieldKind.DATE),
    Field("advertisement_date", FieldKind.TIMESTAMP),
    Field("bid_submission_deadline", FieldKind.TIMESTAMP),
    Field("date_of_award", FieldKind.TIMESTAMP),
    Field("latitude", FieldKind.NUMBER),
    Field("longitude", FieldKind.NUMBER),
    Field("contractor", FieldKind.TEXT, "contractor_raw"),
    Field("winner_names", FieldKind.TEXT, "winner_names_raw"),
    Field("advertisement", FieldKind.TEXT, "advertisement_url"),
    Field("contract_agreement", FieldKind.TEXT, "contract_agreement_url"),
    Field("notice_of_award", FieldKind.TEXT, "notice_of_award_url"),
    Field("notice_to_proceed", FieldKind.TEXT, "notice_to_proceed_url"),
    Field("program_of_work", FieldKind.TEXT, "program_of_work_url"),
    Field("engineering_design", FieldKind.TEXT, "engineering_design_url"),
    Field("verified", FieldKind.BOOLEAN, "is_verified"),
    Field("is_verified_by_agency", FieldKind.BOOLEAN),
    Field("is_verified_by_public", FieldKind.BOOLEAN),
    Field("total_images", FieldKind.INTEGER),
    Field("has_images", FieldKind.BOOLEAN),
    Field("latest_image_date", FieldKind.TIMESTAMP, "latest_image_at"),
    Field("is_live", FieldKind.BOOLEAN),
    Field("livestream_url", FieldKind.TEXT),
    Field("livestream_video_id", FieldKind.TEXT),
    Field("livestream_detected_at", FieldKind.TIMESTAMP),
)

# Maps each array column to the column holding its element count.
LIST_COUNT_COLUMNS = {
    "bidders": "bidder_count",
    "components": "component_count",
    "coordinates": "coordinate_count",
}

# Maps each redundant column to the original column it should equal.
DUPLICATE_COLUMNS = {
    "infra_type_1": "infra_type",
    "latitude_1": "latitude",
    "longitude_1": "longitude",
}

# Staged columns that hold monetary amounts.
AMOUNT_COLUMNS = ("budget_php", "abc_php", "award_amount_php", "amount_paid_php")

# Bounding box of the country, in degrees.
LATITUDE_RANGE = (4.0, 21.5)
LONGITUDE_RANGE = (116.0, 127.0)

# Contract ID format: year, office code and serial number, e.g. 22AB0013.
CONTRACT_ID_PATTERN = r"\A[0-9]{2}[A-Z0-9]{2}[0-9]{4}\z"


def get_fields_for_sources(*source_columns: str) -> tuple[Field, ...]:
    """Return the field definitions for the given source columns, for jobs that need only a subset."""
    fields_by_source = {field.source: field for field in FIELDS}
    return tuple(fields_by_source[source_column] for source_column in source_columns)
