"""pulsegrid: a wearable-telemetry lakehouse built from PySpark DataFrame operators.

Daily landing batches of users, devices, sessions and vital-sign readings are
validated, deduplicated and upserted into silver tables, bad rows are
quarantined, a data-quality gate decides whether gold tables are published,
query and storage cost are accounted for, and old readings move to a verified
cold tier. Every transform is a ``DataFrame -> DataFrame`` function; only the
modules in :mod:`pulsegrid.sources` and :mod:`pulsegrid.plans` touch storage.
"""

__version__ = "0.1.0"
