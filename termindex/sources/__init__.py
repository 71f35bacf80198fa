"""Sources and sinks: landed tables, text files, the term table and text output."""

from termindex.sources.tables import (
    CORPUS_FILES_SCHEMA,
    CORPUS_LINES_SCHEMA,
    DOCUMENTS_SCHEMA,
    STOP_TERMS_SCHEMA,
    TERM_CELLS_SCHEMA,
    read_corpus_files,
    read_corpus_lines,
    read_documents,
    read_stop_terms,
    read_term_cells,
    read_text_files,
    table_path,
)
from termindex.sources.term_table import current_snapshot, read_term_table, write_term_table
from termindex.sources.text_sink import read_lines, read_range, write_lines, write_text

__all__ = [
    "CORPUS_FILES_SCHEMA",
    "CORPUS_LINES_SCHEMA",
    "DOCUMENTS_SCHEMA",
    "STOP_TERMS_SCHEMA",
    "TERM_CELLS_SCHEMA",
    "current_snapshot",
    "read_corpus_files",
    "read_corpus_lines",
    "read_documents",
    "read_lines",
    "read_range",
    "read_stop_terms",
    "read_term_cells",
    "read_term_table",
    "read_text_files",
    "table_path",
    "write_lines",
    "write_text",
    "write_term_table",
]
