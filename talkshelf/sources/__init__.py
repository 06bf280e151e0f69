"""Readers and writers: Parquet tables, CSV extracts and document folders."""

from talkshelf.sources.tables import Extracts, read_extracts, read_table
from talkshelf.sources.csv import read_csv_plain, read_csv_quoted
from talkshelf.sources.documents import read_documents, write_documents
from talkshelf.sources.storage import work_dir

__all__ = [
    "Extracts",
    "read_extracts",
    "read_table",
    "read_csv_plain",
    "read_csv_quoted",
    "read_documents",
    "write_documents",
    "work_dir",
]
