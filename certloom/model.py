"""Data model shared by all jobs: statuses, record fields and key columns."""

COMPLIANT = "Compliant"
ON_ROADMAP = "On Roadmap"
NOT_COMPLIANT = "Not Compliant"
NOT_APPLICABLE = "Not Applicable"
STATUSES = (COMPLIANT, ON_ROADMAP, NOT_COMPLIANT, NOT_APPLICABLE)
APPLICABLE_STATUSES = (COMPLIANT, ON_ROADMAP, NOT_COMPLIANT)

# The eleven fields of a long-format record, mapped to their headings in CSV and JSON files.
LONG_HEADINGS = {
    "product": "Product",
    "feature": "Feature",
    "product_area": "Product Area",
    "infrastructure": "Infrastructure",
    "region": "Region",
    "category": "Category",
    "subcategory": "Subcategory",
    "certification": "Certification",
    "compliance_status": "Compliance Status",
    "roadmap_quarter": "Roadmap Quarter",
    "notes": "Additional Information (Notes)",
}
FIELDS = tuple(LONG_HEADINGS)
FIELDS_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

# Columns compared to detect a change in an item's status.
STATUS_COLUMNS = ("compliance_status", "roadmap_quarter")

# Fallback market for certifications missing from the mapping.
DEFAULT_MARKET = {"region": "Global", "category": "", "subcategory": ""}
MARKET_COLUMNS = tuple(DEFAULT_MARKET)

# A snapshot is one full copy of an inventory. An item is the entity tracked across snapshots.
SNAPSHOT_KEYS = ("inventory_id", "snapshot_ts")
RECORD_KEYS = (*SNAPSHOT_KEYS, "row_idx")
PRODUCT_LINE_KEYS = ("product", "feature", "infrastructure")
ITEM_KEYS = ("inventory_id", *PRODUCT_LINE_KEYS, "certification")

# The only status code treated as success, for both the document library and the collector.
HTTP_OK = 200
