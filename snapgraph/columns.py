"""Registry export columns and their CSV headers."""

LIST_COLUMNS = (
    "organizations",
    "organization_types",
    "programs",
    "partnership_types",
    "status",
    "investments",
    "science_fields",
)

# A difference in any of these marks a record as "changed". Results list them in this order.
TRACKED_COLUMNS = (*LIST_COLUMNS, "division", "contact")

# When this column changes, the ID may have been reassigned to a different partnership.
IDENTITY_COLUMN = "organizations"

# The original and revised contract amounts.
AMOUNT_COLUMNS = ("contract_amount", "contract_amount_v2")

# CSV header of each column. Readers accept overrides for exports that use different headers.
HEADERS = {
    "id": "ID",
    "organizations": "Partnership Organization Name",
    "department": "Department, Center or Institute",
    "organization_types": "Organization Type",
    "description": "Description",
    "website": "Partner's Website",
    "division": "Division/ Office/ Branch",
    "programs": "Relevant Program(s) and/ or Project(s)",
    "contact": "Main Point of Contact",
    "partnership_types": "Partnership Type",
    "engagement": "How engaged are we?",
    "status": "Status of Partnership",
    "agreement": "Agreement",
    "contract_amount": "Contract Amount",
    "contract_amount_v2": "Contract Amount v2",
    "investments": "Investments",
    "science_fields": "Science and Technology Fields",
    "main_product": "Main Product",
    "secondary_product": "Secondary Product",
    "plan_alignment": "Plan Alignment",
    "challenges": "Any challenges?",
    "opportunities": "Any opportunities? If so, which?",
    "modified": "Modified",
    "modified_by": "Modified By",
}

# CSV headers of the two taxonomy levels.
TAXONOMY_HEADERS = {
    "category": "1st Level (Science Category)",
    "field": "2nd Level (Science Field)",
}


def get_agency_headers(acronym: str) -> dict[str, str]:
    """Return the header overrides for exports whose headers include the agency's acronym."""
    return {
        "division": f"{acronym} Division/ Office/ Branch",
        "programs": f"Relevant {acronym} Program(s) and/ or Project(s)",
        "contact": f"Main {acronym} Point of Contact",
        "investments": f"{acronym} Investments",
    }
