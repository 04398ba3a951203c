"""Readers for file listings and export documents."""

from docflat.sources.listing import (
    LISTING_SCHEMA,
    read_listing,
    current_files,
    list_files,
    read_landing_folder,
)
from docflat.sources.documents import (
    DOCUMENT_SCHEMA,
    parse_documents,
    read_documents,
    as_documents,
    drop_corrupt,
    document_scan,
    valid_documents,
)

__all__ = [
    "LISTING_SCHEMA",
    "read_listing",
    "current_files",
    "list_files",
    "read_landing_folder",
    "DOCUMENT_SCHEMA",
    "parse_documents",
    "read_documents",
    "as_documents",
    "drop_corrupt",
    "document_scan",
    "valid_documents",
]
