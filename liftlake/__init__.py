"""Incremental raw, bronze and gold tables for workout exports, built on PySpark."""

from liftlake.session import build_session
from liftlake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
