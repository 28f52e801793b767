"""Shared job plumbing: the warehouse of a run and the pipeline over a landing folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from regwatch import AS_OF
from regwatch.plans.pipeline import Pipeline
from regwatch.session import apply_defaults, run_dir
from regwatch.sources.store import Warehouse

# Salt of the published director aliases for the bundled sample data. It is a
# secret: a real deployment passes its own and never publishes it.
DEMO_SALT = "demo-salt-2026"


def open_warehouse(spark: SparkSession, purpose: str, tables: str | None = None) -> Warehouse:
    """The warehouse in the folder ``tables``, or a new one under the session's shared folder."""
    return Warehouse(spark, tables or run_dir(spark, purpose))


def pipeline(spark: SparkSession, root: str, purpose: str, store: tuple[str, ...] = (),
             as_of: str = AS_OF, with_extraction: bool = True, tables: str | None = None) -> Pipeline:
    """The layers over ``root``, writing the ``store`` layers to the warehouse in ``tables``."""
    apply_defaults(spark)
    return Pipeline(spark, root, as_of=as_of, warehouse=open_warehouse(spark, purpose, tables),
                    store=store, with_extraction=with_extraction)
