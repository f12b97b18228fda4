"""Circulation analytics for a lending library, built on Apache Spark."""

from shelfmark.model import Library
from shelfmark.session import build_session
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store

__all__ = ["Library", "Store", "build_session", "read_library"]
