"""Shared fixtures: one local session, and landed tables built from hand-written rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from marketlens.session import build_session
from marketlens.sources.landed import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "marketlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def utc(text: str) -> datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS``."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


@pytest.fixture
def land(spark):
    """Write tables of hand-built rows into a new folder and return the folder.

    Each argument maps a landed table name to a list of row dicts; missing
    fields are null.  Tables not given are written empty, so every query can
    read all of its inputs.
    """
    def write(**tables) -> str:
        folder = tempfile.mkdtemp(prefix="marketlens-tables-")
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            spark.createDataFrame(tuples, schema).coalesce(1).write.parquet(table_path(folder, name))
        return folder
    return write


def rows_of(df, order=None) -> list[dict]:
    """Collected rows as dicts, sorted by ``order`` columns when given."""
    out = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in order))
    return out
