"""The recall preset: every rule value the cleaning, rollup and summaries use.

Rules are plain data so that each transform takes them as parameters; the
functions in :mod:`recallspark.functions` compile them into Column expressions
once per query, never per row.
"""

from __future__ import annotations

# Postal codes kept by state cleaning: the 50 states, then DC, PR, GU and VI.
# AS and MP are deliberately absent.
US_STATE_CODES: tuple[str, ...] = (
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD",
    "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE", "NH",
    "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY",
    "DC", "PR", "GU", "VI",
)

# The only country whose state field is trusted.
US_COUNTRY = "United States"

# Reason categories, in priority order: the first pattern found anywhere in the
# lower-cased reason text wins. Patterns follow Python's regex dialect, where
# \s and \b are Unicode-aware and '.' stops only at a newline.
REASON_RULES: tuple[tuple[str, str], ...] = (
    ("Undeclared Allergen", r"undeclared|allerg|does not declare|fail(s)?\s+to\s+declare"),
    ("Listeria", r"listeria"),
    ("Salmonella", r"salmonella"),
    ("E. coli", r"e\.?\s?coli"),
    ("Foreign Material", r"foreign material|foreign object|metal|plastic|glass fragment"),
    ("Heavy Metal Contamination", r"\blead\b|arsenic|mercury|cadmium"),
    ("Pesticide/Chemical", r"pesticide|chemical residue|contamina.*chemical"),
    ("Temperature Abuse/Spoilage", r"temperature abus|not stored refrigerat|spoilage|swollen|\bbloat|leak"),
    ("Labeling/Misbranding", r"mislabel|label(l)?ing|misbranded|incorrect label"),
    ("Insanitary/Processing", r"insanitary|underprocess|unapproved process|under-process|\bgmp\b|good manufacturing practice"),
    ("Other Pathogen/Contamination", r"contamina|bacteria|pathogen|norovirus|mold"),
)

# Label of reasons no rule matches, and of missing reasons.
RESIDUAL_CATEGORY = "Other"

# Severity rank of a classification, most severe first; anything else ranks 99.
CLASSIFICATION_RANK: dict[str, int] = {
    "Class I": 0,
    "Class II": 1,
    "Class III": 2,
    "Not Yet Classified": 3,
}

# Resolution rank of a status, least resolved first; anything else ranks 99.
STATUS_RANK: dict[str, int] = {
    "Ongoing": 0,
    "Completed": 1,
    "Terminated": 2,
}

UNKNOWN_RANK = 99

# The status that closes a recall.
TERMINATED = "Terminated"

# Severity score for the map views: higher is worse; anything else scores 0.
SEVERITY_SCORE: dict[str, int] = {
    "Class I": 3,
    "Class II": 2,
    "Class III": 1,
}

# The three severity classes shown side by side in charts.
SEVERITY_CLASSES: tuple[str, ...] = ("Class I", "Class II", "Class III")

# Spellings of a missing voluntary/mandated flag, and what they become.
VOLUNTARY_SENTINELS: tuple[str, ...] = ("N/A", "")
VOLUNTARY_UNKNOWN = "Unknown"
VOLUNTARY_FIRM = "Voluntary: Firm initiated"
VOLUNTARY_MANDATED = "FDA Mandated"

NOT_YET_CLASSIFIED = "Not Yet Classified"

# Event size buckets: (label, largest size in the bucket), in display order.
# Labels use an en dash (U+2013). The last bucket has no upper edge; a size of
# 0 falls into the second bucket, as in the original dashboard.
EVENT_SIZE_BUCKETS: tuple[tuple[str, int | None], ...] = (
    ("1 (single recall)", 1),
    ("2–5", 5),
    ("6–20", 20),
    ("21–100", 100),
    ("100+", None),
)

# Events above this many recalls are "mega events" in the FAQ.
MEGA_EVENT_SIZE = 100

# Known cell corrections applied to raw text before parsing:
# recall_number -> {column: corrected raw text}.
# F-0880-2013 carries the transposed initiation date 02121207; its other dates
# show it was 2012-12-07.
KNOWN_FIXES: dict[str, dict[str, str]] = {
    "F-0880-2013": {"recall_initiation_date": "20121207"},
}

# Raw date columns, stored as yyyyMMdd text.
DATE_COLUMNS: tuple[str, ...] = (
    "recall_initiation_date",
    "center_classification_date",
    "report_date",
    "termination_date",
)

# Dates outside this range are treated as unreadable (the range of a
# nanosecond timestamp, which the original tables were stored in).
DATE_MIN = "1677-09-22"
DATE_MAX = "2262-04-11"

# Box plot whisker reach, in interquartile ranges.
WHISKER_IQR = 1.5

# Columns removed by cleaning: a constant and an always-empty object.
DROPPED_COLUMNS: tuple[str, ...] = ("openfda", "product_type")

# Columns the event rollup takes from the first row (by recall_number) that has them.
FIRST_VALUE_COLUMNS: tuple[str, ...] = ("voluntary_mandated", "recalling_firm", "state", "country")
