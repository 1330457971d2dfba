"""Column expressions built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python runs per row.
"""

from clickweave.functions.text import clean_label, normalise_search_term, referrer_host
from clickweave.functions.timestamps import iso_utc_text, parse_event_time, utc_date

__all__ = [
    "clean_label",
    "iso_utc_text",
    "normalise_search_term",
    "parse_event_time",
    "referrer_host",
    "utc_date",
]
