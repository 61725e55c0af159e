"""paddock: a PySpark library for layered racing-data lakes.

Raw deliveries are ingested into typed, audit-stamped processed tables, loaded
incrementally by replacing only the delivered race partitions, joined into
reporting tables and ranked season standings, and analysed with DataFrame jobs.
Row changes, upserts and point-in-time reads are ordinary DataFrame transforms
over Parquet tables.
"""
