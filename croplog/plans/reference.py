"""Reference SQL for the jobs whose result plain SQL can state, kept as `.sql` files in `croplog/plans/sql/`.

Each file is standard SQL over the record tables registered under their own names; tests run it with an independent
engine and compare the rows with the job's result. The integrity reports are the full list of a load, cut to their rules.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
REPORTED_RULES = {
    "check_not_null": "'not_null'",
    "check_primary_key": "'duplicate_key', 'zero_key'",
    "check_foreign_key": "'orphan'",
    "check_types_widths": "'too_wide'",
}


def reference_sql(name: str) -> str:
    if name in REPORTED_RULES:
        return f"SELECT * FROM (\n{reference_sql('load_crop_dataset')}\n) r WHERE rule IN ({REPORTED_RULES[name]})"
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted({p.stem for p in SQL_DIR.glob("*.sql")} | set(REPORTED_RULES))
