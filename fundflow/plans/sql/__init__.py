"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file is an independent statement of a report over the
source tables registered as views under their own names.  The test suite runs
them in DuckDB and compares with the Spark plans; they are not used by the
Spark jobs themselves.
"""

from __future__ import annotations

from importlib import resources

AS_WRITTEN_FLOWS = (
    "ach_in", "ach_out", "cheque_in_plain", "cheque_in_coded", "cheque_out_plain", "cheque_out_coded",
    "rtgs_in", "rtgs_out", "pos_out", "pos_in", "switch_in", "switch_out",
)
CORRECTED_FLOWS = (
    "ach_in", "ach_out_corrected", "cheque_in_plain", "cheque_in_coded", "cheque_out_plain_corrected",
    "cheque_out_coded", "rtgs_in_corrected", "rtgs_out_corrected", "pos_out_corrected", "pos_in_corrected",
    "switch_in_corrected", "switch_out_corrected",
)


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every report that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


# Reports stated over the ledger: their SQL reads a view ``ledger`` (as established)
# or ``ledger_corrected``, or both, which :func:`full` defines in front of the statement.
OVER_LEDGER = {
    "ledger_correction_impact": "both",
    "flow_control_totals": "ledger",
    "flow_preview": "ledger",
    "daily_ledger_run": "ledger",
    "daily_ledger_restart": "ledger",
    "net_position_by_party": "ledger_corrected",
    "branch_daily_summary": "ledger_corrected",
    "branch_day_over_day": "ledger_corrected",
    "rail_direction_rollup": "ledger_corrected",
    "rail_pivot": "ledger_corrected",
    "top_parties_by_inflow": "ledger_corrected",
    "customer_flow_rollup": "ledger_corrected",
    "running_net_by_account": "ledger_corrected",
    "inflow_spike_alerts": "ledger_corrected",
    "cross_rail_active_parties": "ledger_corrected",
    "party_activity_span": "ledger_corrected",
    "related_party_position": "ledger_corrected",
    "deposit_retention": "ledger_corrected",
}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def full(name: str) -> str:
    """A self-contained statement of report ``name`` over the source tables."""
    if name == "daily_ledger":
        return ledger_sql(False)
    if name == "daily_ledger_corrected":
        return ledger_sql(True)
    body = load(name)
    view = OVER_LEDGER.get(name)
    if view is None:
        return body
    views = ("ledger", "ledger_corrected") if view == "both" else (view,)
    head = "WITH " + ", ".join(f"{v} AS (\n{ledger_sql(v == 'ledger_corrected')}\n)" for v in views)
    stmt = _strip_comments(body)
    if stmt[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE{head[4:]},{stmt[14:]}"
    if stmt[:4].upper() == "WITH":
        return f"{head},{stmt[4:]}"
    return f"{head}\n{stmt}"


def ledger_sql(corrected: bool = False) -> str:
    """The ledger as the UNION ALL of the twelve flow statements."""
    flows = CORRECTED_FLOWS if corrected else AS_WRITTEN_FLOWS
    return "\nUNION ALL\n".join(f"SELECT * FROM (\n{load(n)}\n)" for n in flows)
