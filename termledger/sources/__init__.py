"""Reading raw feeds and reading and writing ledger snapshots."""
