"""fundflow: daily money-flow reporting for a bank's payment rails on Apache Spark.

The package reads dated Parquet snapshots of account transfers (ACH), cheque
clearing, real-time gross settlement (RTGS), merchant settlements and the card
switch log, cleans their identifiers, applies the bank's business rules,
enriches them with card, account and bank lookups, and sums the money per
party, bank and branch.  Everything is expressed with DataFrame operations so
that Catalyst and adaptive query execution plan the work on any cluster size.

Sub-packages:

* ``functions``  column expressions (trimming, account cut, code padding, ...)
* ``sources``    declared table schemas, readers, the daily snapshot and catalog
* ``operators``  table-level building blocks: cleaning, lookups, aggregates
* ``plans``      the reports: the twelve flows, the ledger and reports on it
* ``streaming``  Structured Streaming versions of the continuous reports
"""

from fundflow.rules import Rules

__all__ = ["Rules"]
