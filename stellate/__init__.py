"""stellate: incremental dimensional-warehouse operators on Spark DataFrames.

The library has two layers. ``operators``, ``functions`` and ``sources`` hold
generic warehouse building blocks (upserts, type-2 history, dense surrogate
keys, validation, hierarchy closure, landing-file readers). ``plans`` composes
them into the vehicle-recall warehouse loads and reports, and ``streaming``
runs the same loads continuously over landed files.

Every load is a function from old table state and a batch to new table state;
writing is a separate step (see ``sources.tables``), so the same code serves a
plain parquet lake or a transactional catalog.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
