"""Expected-result SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` computes what the job of that name returns, over
views named after the input tables.  Files that use the enriched log start
with ``SELECT`` and get the shared ``sql/enriched.cte`` prepended as
``WITH enriched AS (...)``.  Tests run them with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    cte = (_DIR / "enriched.cte").read_text()
    out = {}
    for f in sorted(_DIR.glob("*.sql")):
        text = f.read_text()
        if "enriched" in text:
            text = f"WITH enriched AS (\n{cte}\n)\n{text}"
        out[f.stem] = text
    return out


ORACLE_SQL: dict[str, str] = _load()
