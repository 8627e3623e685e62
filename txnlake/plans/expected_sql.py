"""DuckDB SQL that states, independently of the Spark code, what each job returns.

One ``<job>.sql`` file per job lives in ``plans/sql``; shared stages (checked rows, histories,
the fact) are fragments pulled in with a ``-- include: <fragment>`` line.  Tests run these
statements over the same Parquet tables (registered as views under their names) and compare.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include:"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    lines = []
    for line in text.splitlines():
        if line.strip().startswith(_INCLUDE):
            fragment = line.strip()[len(_INCLUDE):].strip()
            lines.append(_expand(_read(f"_{fragment}.sql")).rstrip())
        else:
            lines.append(line)
    return "\n".join(lines)


def load() -> dict[str, str]:
    """Every job's expected-result SQL, keyed by job name."""
    out = {}
    for entry in resources.files(__package__).joinpath("sql").iterdir():
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = _expand(entry.read_text(encoding="utf-8"))
    return dict(sorted(out.items()))


EXPECTED_SQL = load()
