"""Register a store's views by name and keep them pointing at its latest version.

A Spark view over Parquet references fixed paths, so it must be recreated whenever a version is published.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from string import Formatter
from threading import Lock
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

if TYPE_CHECKING:
    from snapferry.sources.store import Version

ViewReader = Callable[["Version", str], DataFrame]

# Per-session registry mapping each view name to its store root and reader function.
_session_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, ViewReader]]] = (
    WeakKeyDictionary()
)
_session_views_lock = Lock()


def register_temp_views(
    version: Version, names: Iterable[str], reader: ViewReader
) -> None:
    """Register temporary views that are refreshed whenever this process publishes to the store."""
    with _session_views_lock:
        _session_views.setdefault(version.store.spark, {}).update(
            dict.fromkeys(names, (version.store.root, reader))
        )
    refresh_views(version)


def refresh_views(version: Version) -> None:
    """Recreate the store's temporary views and catalog views against the given version."""
    manifest = version.manifest
    with _session_views_lock:
        registrations = list(_session_views.items())
    for name, sql in manifest.views.items():
        tables = {table for _, table, _, _ in Formatter().parse(sql) if table}
        if not tables <= manifest.folders.keys():
            continue
        for session, views in registrations:
            root, reader = views.get(name, (None, None))
            if root == version.store.root:
                reader(version.through(session), name).createOrReplaceTempView(name)
        if manifest.view_database:
            scans = {
                table: f"({' UNION ALL '.join(map(_parquet_scan_sql, version.paths(table)))})"
                for table in tables
            }
            version.store.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {manifest.view_database}"
            )
            version.store.spark.sql(
                f"CREATE OR REPLACE VIEW {manifest.view_database}.{name} AS {sql.format(**scans)}"
            )


def _parquet_scan_sql(path: str) -> str:
    return f"SELECT * FROM parquet.`{path}`"
