"""Learning-assessment analytics on Apache Spark: from CSV feeds and live answers to governed accuracy metrics."""

from scoremill.reader import Reader
from scoremill.session import build_session
from scoremill.sources.namespace import Namespace
from scoremill.sql_guard import AccessDeniedError

__all__ = ["AccessDeniedError", "Namespace", "Reader", "build_session"]
__version__ = "0.2.0"
