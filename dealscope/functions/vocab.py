"""Fixed vocabularies: placeholder texts, date patterns, label dictionaries,
probabilities, column aliases and quality key fields.

The values are data, not logic: they decide what the cleaned boards contain,
so they are written out in full here and every expression reads them.
"""

from __future__ import annotations

# Cell texts that mean "no value" (compared trimmed and lower-cased).
SENTINELS = [
    "", "-", "--", "---", "?", "#n/a", "n/a", "na", "nan", "none", "null",
    "tbd", "undefined", "unknown",
]

# Date patterns tried in this order (Spark datetime patterns). Day-first
# patterns come before month-first ones, so 03/04/2024 is 3 April.
DATE_PATTERNS = [
    "yyyy-M-d",
    "yyyy-M-d'T'H:m:s",
    "yyyy-M-d'T'H:m:sXXX",
    "yyyy-M-d'T'H:m:sXX",
    "d/M/yyyy",
    "d-M-yyyy",
    "M/d/yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d-MMM-yyyy",
    "d-MMMM-yyyy",
    "yyyy-M-d H:m:s",
    "yyyy-M-d H:m",
    "yyyy/M/d",
    "M-d-yyyy",
]

# Label dictionaries: canonical label -> lower-case raw spellings that map to
# it. Each canonical label also matches its own lower-case form.
SECTOR_LABELS = {
    "Agriculture": ["agri", "agricultural", "agro", "farming"],
    "Aviation": [],
    "Construction": [],
    "Defence": ["defense", "military", "security & surveillance", "security and surveillance"],
    "DSP": [],
    "Energy": ["energy sector", "oil & gas", "oil and gas", "power", "power line", "powerline", "solar"],
    "Forestry": ["forest"],
    "Government": ["govt"],
    "Industrial": ["industry"],
    "Infrastructure": ["infra"],
    "Logistics": ["supply chain"],
    "Manufacturing": [],
    "Mining": ["mines"],
    "Others": ["misc", "miscellaneous", "other"],
    "Railways": ["rail", "railway"],
    "Renewables": ["renewable", "renewable energy"],
    "Telecom": ["telecommunications"],
    "Tender": [],
}

DEAL_STAGE_LABELS = {
    "Prospecting": ["prospect"],
    "Lead": ["a. lead generated", "lead generated"],
    "Qualified": ["b. sales qualified leads", "qualification"],
    "Demo": ["c. demo done", "d. feasibility", "i. poc", "demo / proposal"],
    "Proposal": ["e. proposal/commercials sent"],
    "Negotiation": ["f. negotiations", "negotiating"],
    "Closed Won": [
        "g. project won", "h. work order received", "j. invoice sent", "k. amount accrued",
        "project completed", "won", "closed",
    ],
    "Closed Lost": ["l. project lost", "n. not relevant at the moment", "o. not relevant at all", "lost"],
    "On Hold": ["m. projects on hold"],
}

DEAL_STATUS_LABELS = {
    "Open": ["active"],
    "Won": ["closed won"],
    "Dead": ["lost", "closed lost", "not relevant at the moment", "not relevant at all"],
    "On Hold": ["hold"],
}

CLOSURE_PROBABILITY_LABELS = {
    "High": ["very high"],
    "Medium": ["med"],
    "Low": ["very low"],
}

# "pending" is Not Started; the longer "details pending" texts are Pending.
EXECUTION_STATUS_LABELS = {
    "Completed": ["complete", "done"],
    "Ongoing": ["in progress", "in-progress", "executed until current month"],
    "Partial": ["partial completed", "partially completed"],
    "Paused": ["pause / struck", "on hold", "hold"],
    "Not Started": ["pending"],
    "Pending": ["details pending", "details pending from client"],
    "Cancelled": ["canceled"],
}

BILLING_STATUS_LABELS = {
    "Billed": ["billed.", "fully billed"],
    "Partially Billed": ["partial billed"],
    "Not Billable": [],
    "Update Required": [],
    "Stuck": [],
    "Pending": [],
}

WO_BILLED_STATUS_LABELS = {
    "Open": [],
    "Closed": ["close"],
}

INVOICE_STATUS_LABELS = {
    "Not Billed Yet": [],
    "Billed": [],
    "Partially Billed": [],
    "Pending": [],
    "Cancelled": [],
}

# Which column each dictionary applies to; used by the cleaners and by the
# per-dictionary label listing.
LABEL_DICTIONARIES = {
    "sector": SECTOR_LABELS,
    "deal_stage": DEAL_STAGE_LABELS,
    "deal_status": DEAL_STATUS_LABELS,
    "closure_probability": CLOSURE_PROBABILITY_LABELS,
    "execution_status": EXECUTION_STATUS_LABELS,
    "billing_status": BILLING_STATUS_LABELS,
    "wo_billed_status": WO_BILLED_STATUS_LABELS,
    "invoice_status": INVOICE_STATUS_LABELS,
}


def lookup_table(labels: dict[str, list[str]]) -> dict[str, str]:
    """Flatten a dictionary to lower-case key -> canonical label.

    A canonical label's own lower-case form is a key; an explicit spelling
    listed under another label wins over it (so "pending" is Not Started).
    """
    table = {canonical.lower(): canonical for canonical in labels}
    for canonical, keys in labels.items():
        for key in keys:
            table[key] = canonical
    return table


# Win probability by canonical deal stage.
STAGE_PROBABILITY = {
    "Closed Lost": 0.00,
    "Prospecting": 0.10,
    "Lead": 0.15,
    "On Hold": 0.20,
    "Qualified": 0.30,
    "Demo": 0.45,
    "Proposal": 0.60,
    "Negotiation": 0.80,
    "Closed Won": 1.00,
}

# Weight of an explicit closure-probability label; it wins over the stage.
LABEL_PROBABILITY = {"Low": 0.20, "Medium": 0.50, "High": 0.80}

# Canonical deal columns and the raw titles accepted for each, first match
# wins. Titles compare on lower-case letters and digits only.
DEAL_ALIASES = {
    "deal_value": ["Masked Deal value", "Deal Value", "Value", "Amount", "Revenue", "Contract Value"],
    "sector": ["Sector/service", "Sector", "Industry", "Vertical", "Category"],
    "deal_stage": ["Deal Stage", "Stage", "Pipeline Stage"],
    "deal_status": ["Deal Status", "Status"],
    "closure_probability": ["Closure Probability", "Win Probability", "Probability"],
    "close_date": ["Close Date (A)", "Close Date", "Expected Close", "Closing Date"],
    "tentative_close_date": ["Tentative Close Date", "Tentative Close"],
    "created_date": ["Created Date"],
    "owner_code": ["Owner code", "Owner", "Account Owner", "Sales Rep", "Assigned To", "Person"],
    "client_code": ["Client Code", "Company", "Client", "Account", "Organization", "Customer"],
}

# Canonical work-order columns and their raw titles; each column also accepts
# its own canonical name.
ORDER_ALIASES = {
    "execution_status": ["Execution Status", "Work Status", "Status"],
    "billing_status": ["Billing Status"],
    "wo_billed_status": ["WO Status (billed)", "WO Status"],
    "invoice_status": ["Invoice Status"],
    "sector": ["Sector", "Industry", "Vertical"],
    "nature_of_work": ["Nature of Work", "Type of Work"],
    "probable_start_date": ["Probable Start Date", "Start Date"],
    "probable_end_date": ["Probable End Date", "End Date"],
    "data_delivery_date": ["Data Delivery Date", "Delivery Date"],
    "po_date": ["Date of PO/LOI", "PO Date"],
    "last_invoice_date": ["Last invoice date"],
    "amount_excl_gst": ["Amount in Rupees (Excl of GST) (Masked)", "Amount in Rupees (Excl of GST)"],
    "amount_incl_gst": ["Amount in Rupees (Incl of GST) (Masked)", "Amount in Rupees (Incl of GST)"],
    "billed_excl_gst": ["Billed Value in Rupees (Excl of GST.) (Masked)", "Billed Value (Excl GST)"],
    "billed_incl_gst": ["Billed Value in Rupees (Incl of GST.) (Masked)", "Billed Value (Incl GST)"],
    "collected_amount": ["Collected Amount in Rupees (Incl of GST.) (Masked)", "Collected Amount"],
    "amount_receivable": ["Amount Receivable (Masked)", "Amount Receivable"],
    "amount_to_bill": ["Amount to be billed in Rs. (Exl. of GST) (Masked)", "Amount to be billed"],
    "quantity_by_ops": ["Quantity by Ops"],
}

# Work-order money columns and their missing-value flags, in output order.
ORDER_AMOUNT_FLAGS = {
    "amount_excl_gst": "is_missing_amount",
    "amount_incl_gst": "is_missing_amount_incl",
    "billed_excl_gst": "is_missing_billed",
    "billed_incl_gst": "is_missing_billed_incl",
    "collected_amount": "is_missing_collected",
    "amount_receivable": "is_missing_receivable",
    "amount_to_bill": "is_missing_to_bill",
    "quantity_by_ops": "is_missing_qty",
}

ORDER_DATE_COLUMNS = [
    "probable_start_date", "probable_end_date", "data_delivery_date", "po_date", "last_invoice_date",
]

# Fields whose completeness scores a board, in warning order.
DEAL_KEY_FIELDS = [
    "deal_value", "sector", "deal_stage", "deal_status", "closure_probability", "close_date",
    "owner_code", "client_code",
]
ORDER_KEY_FIELDS = [
    "execution_status", "sector", "amount_excl_gst", "billed_excl_gst", "billing_status",
    "wo_billed_status", "probable_start_date", "probable_end_date", "data_delivery_date",
]

# Board ids of the work-management service.
DEALS_BOARD_ID = 4417730021
ORDERS_BOARD_ID = 4417730188

# Invoice states that count as invoiced for collection follow-up.
INVOICED_STATES = ["billed", "closed", "not billable"]

# Quality thresholds: a field is sparse above this missing percent; a board
# needs a caveat below this score or at this many warnings.
SPARSE_FIELD_PCT = 30
CAVEAT_SCORE = 65
CAVEAT_WARNINGS = 4
