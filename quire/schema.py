"""Column names and fixed vocabularies shared by the jobs."""

# Catalogue dump fields, in the order they appear on every line.
CATALOGUE_FIELDS = [
    "title", "creator", "type", "publisher", "date", "language", "format",
    "relation", "rights", "identifier", "description", "subject",
    "coverage", "contributor", "source",
]

# The key each catalogue field is expected to carry, by position.
CATALOGUE_KEYS = [
    "Title", "Creator", "Type", "Publisher", "Date", "Language", "Format",
    "Relation", "Rights", "Identifier", "Description", "Subject",
    "Coverage", "Contributor", "Source",
]

# Fields of a compiled record: clean title first, the year span after the date.
COMPILED_FIELDS = (
    ["clean_title"] + CATALOGUE_FIELDS[:5] + ["min_date", "max_date"] + CATALOGUE_FIELDS[5:]
)

# The 21 columns of a catalogue export, in export order.
CATALOGUE_EXPORT_COLUMNS = ["id"] + COMPILED_FIELDS + ["source_library", "register"]

# Register CSV headers that must all be present, and the export names they take.
REGISTER_HEADERS = [
    "Register Year", "Register Block", "Page in PDF", "Line number", "Book Title", "Publisher",
]
REGISTER_RENAMES = {
    "Register Year": "register",
    "Register Block": "block",
    "Page in PDF": "page",
    "Line number": "line",
    "Book Title": "title",
    "Publisher": "publisher",
}
# Snake-case names used for the raw values read under each header.
REGISTER_RAW_COLUMNS = {
    "Register Year": "register_year",
    "Register Block": "register_block",
    "Page in PDF": "page_in_pdf",
    "Line number": "line_number",
    "Book Title": "book_title",
    "Publisher": "publisher",
}
# The optional column carried into the export, matched by exact name.
REGISTER_CREATOR_HEADER = "creator"

# The nine columns of a register export, in export order.
REGISTER_EXPORT_COLUMNS = [
    "id", "register", "block", "page", "line", "title", "publisher", "creator", "clean_title",
]

# Library codes a catalogue export may carry.
LIBRARY_CODES = ["BDL", "BTL", "CAL", "NLS", "TCD"]
DEFAULT_LIBRARY = "NLS"

# Years a 1 January date is exported for; outside them the date is left empty.
EXPORT_YEAR_BOUNDS = (1678, 2262)
# Dated window slices raise an earlier min_date to this year.
MIN_YEAR_FLOOR = 1678

# Name of the window that collects undated records.
UNDATED_WINDOW = "undated"
