"""Reading the store's tables with their declared schemas and writing new versions."""

from corpusflow.sources.tables import read_table, read_corpus
from corpusflow.sources.store import RunFolder, work_root

__all__ = ["read_table", "read_corpus", "RunFolder", "work_root"]
