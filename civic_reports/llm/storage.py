"""Keeping intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from civic_reports.session import keep, shared_dir

__all__ = ["keep", "new_folder", "shared_dir"]


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
