"""Schemas of JSON payloads and stored tables.

Schemas are DDL strings, usable before a session exists. Payload leaves are
strings: a JSON number, boolean or nested value arrives as
its JSON text and is typed afterwards, so one bad value never nulls its
neighbours.
"""

from __future__ import annotations


PROFILE_JSON = (
    "company_name string, company_status string, type string, date_of_creation string, "
    "has_insolvency_history string, has_charges string, has_been_liquidated string, "
    "accounts struct<next_accounts: struct<due_on: string, overdue: string>, "
    "last_accounts: struct<type: string>>, "
    "confirmation_statement struct<next_due: string, overdue: string>"
)

OFFICER_ITEM = (
    "struct<name: string, officer_role: string, person_number: string, "
    "links: struct<officer: struct<appointments: string>>, appointed_on: string, "
    "appointed_before: string, resigned_on: string, is_pre_1992_appointment: string, "
    "date_of_birth: struct<month: string, year: string>, nationality: string, "
    "country_of_residence: string, address: struct<postal_code: string>>"
)

OFFICERS_JSON = (
    "active_count string, resigned_count string, total_results string, items_per_page string, "
    f"items array<{OFFICER_ITEM}>"
)

FILING_ITEM = (
    "struct<date: string, type: string, category: string, subcategory: string, "
    "description: string, links: struct<document_metadata: string>>"
)

FILING_HISTORY_JSON = (f"items array<{FILING_ITEM}>")

# Stored tables.
COMPANY_ENRICHMENT = (
    "company_number string, profile string, officers string, filing_history string, "
    "fetched_at timestamp"
)

OFFICER_APPOINTMENTS = (
    "officer_id string, officer_name string, appointments string, total_results int, "
    "pages_complete boolean, fetched_at timestamp"
)

ACCOUNTS_DOCUMENTS = (
    "company_number string, filing_date date, accounts_type string, doc_format string, "
    "doc_text string, char_count int, fetched_at timestamp"
)

ACCOUNTS_PDFS = (
    "company_number string, filing_date date, accounts_type string, pdf_bytes binary, "
    "size_bytes int, fetched_at timestamp"
)

EXTRACTED_FLAGS = (
    "company_number string, going_concern boolean, going_concern_ev string, "
    "auditor_resignation boolean, auditor_resign_ev string, related_party boolean, "
    "related_party_ev string, accounts_kind string, model string, extracted_at timestamp"
)

EXTRACTION_REJECTS = (
    "company_number string, model string, requested_at timestamp, reason string, reply string"
)

MODEL_REPLIES = (
    "company_number string, model string, reply string, error string, requested_at timestamp"
)

COMPANY_RISK = (
    "company_number string, company_name string, company_status string, company_type string, "
    "post_town string, date_of_creation date, sic_description string, risk_score int, "
    "risk_tier string, is_enriched boolean, is_ai_extracted boolean, "
    "flag_accounts_overdue int, flag_conf_overdue int, flag_strike_off int, flag_insolvency int, "
    "flag_dormant int, flag_officer_turnover int, flag_network_high int, "
    "flag_network_medium int, flag_going_concern int, flag_auditor_resignation int, "
    "flag_related_party int"
)

# Bulk register columns in the order of the monthly files, with their raw headers.
BULK_HEADERS = [
    ("companynumber", " CompanyNumber"),
    ("companyname", "CompanyName"),
    ("companystatus", "CompanyStatus"),
    ("companycategory", "CompanyCategory"),
    ("countryoforigin", "CountryOfOrigin"),
    ("regaddress_addressline1", "RegAddress.AddressLine1"),
    ("regaddress_posttown", "RegAddress.PostTown"),
    ("regaddress_postcode", "RegAddress.PostCode"),
    ("incorporationdate", "IncorporationDate"),
    ("accounts_nextduedate", "Accounts.NextDueDate"),
    ("accounts_accountcategory", "Accounts.AccountCategory"),
    ("confstmtnextduedate", "ConfStmtNextDueDate"),
    ("siccode_sictext_1", "SICCode.SicText_1"),
    ("siccode_sictext_2", "SICCode.SicText_2"),
    ("regaddress_addressline2", "RegAddress.AddressLine2"),
    ("regaddress_county", "RegAddress.County"),
    ("accounts_accountrefday", "Accounts.AccountRefDay"),
    ("accounts_accountrefmonth", "Accounts.AccountRefMonth"),
    ("accounts_lastmadeupdate", "Accounts.LastMadeUpDate"),
    ("confstmtlastmadeupdate", "ConfStmtLastMadeUpDate"),
    ("mortgages_nummortcharges", "Mortgages.NumMortCharges"),
    ("previousname_1_condate", "PreviousName_1.CONDATE"),
    ("previousname_1_companyname", "PreviousName_1.CompanyName"),
    ("regaddress_careof", "RegAddress.CareOf"),
    ("uri", "URI"),
]

REGISTER_COLUMNS = [name for name, _ in BULK_HEADERS] + ["source_file"]
