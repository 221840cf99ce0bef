"""Readers with declared schemas."""

from tidewater.sources.raw import (
    read_code_dictionary,
    read_csv_inferred,
    read_invoice_csv,
    read_json_documents,
    read_news_event_export,
    read_patients_csv,
    read_ratings_text,
    read_text_lines,
    read_titles_text,
)
from tidewater.sources.tables import read_table, table_path

__all__ = [
    "read_code_dictionary", "read_csv_inferred", "read_invoice_csv", "read_json_documents",
    "read_news_event_export", "read_patients_csv", "read_ratings_text", "read_table",
    "read_text_lines", "read_titles_text", "table_path",
]
