"""Table-level building blocks of the reports: cleaning, lookups and aggregates."""
