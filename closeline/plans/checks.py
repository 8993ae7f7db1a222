"""SQL statements of what some queries return, for cross-checking them with another
engine (DuckDB) over the same tables registered as views under their names.

Each statement lives in ``sql/<name>.sql`` beside this module and is named for what it
computes; :data:`QUERY_SQL` maps query names to them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

QUERY_SQL = {
    "read_manifest": "typed_manifest",
    "history_span": "manifest_history_span",
    "select_universe": "universe_usage",
    "select_universe_defaults": "universe_defaults",
    "select_universe_span": "universe_with_span",
    "selection_rule_flags": "selection_rule_flags",
    "universe_ranking": "universe_rank",
    "universe_csv_round_trip": "universe_usage",
    "included_tickers": "included_tickers",
    "scan_payloads": "scanned_files",
    "ticker_from_path": "file_tickers",
    "usable_payloads": "usable_files",
}


def sql_text(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def query_sql(query: str) -> str:
    """The cross-check statement of a query."""
    return sql_text(QUERY_SQL[query])
