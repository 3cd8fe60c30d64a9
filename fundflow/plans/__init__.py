"""The reports: flows, the daily ledger and the analyses built on them."""
