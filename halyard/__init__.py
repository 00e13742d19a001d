"""Data-center operations analytics on Spark.

The package turns inventory snapshots, landed inventory files, raw gateway
events and server telemetry into the reports, ledgers and findings an
operations team runs: capacity and health rollups, connectivity paths,
ingestion audits, anomaly detection, trend forecasts and incident
correlation.  Every job is a DataFrame plan, so Catalyst prunes, pushes
down and picks join strategies; nothing passes whole through the driver.

Layout:

* ``sources``   -- reading the stored tables, landed files and raw events.
* ``functions`` -- column expressions shared by the jobs.
* ``operators`` -- reusable DataFrame operators (keyed merge, newest row,
  skew-safe ordered windows, sessions, bounded reachability).
* ``plans``     -- the jobs themselves, one function per report or ledger.
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

from halyard.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
