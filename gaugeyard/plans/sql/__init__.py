"""DuckDB reference queries that compute each job's expected result from the input tables.

Tests compare each job with its reference query. Queries can use the relations in ``shared/`` by
name and the expressions in ``macros/`` as ``$name(argument)``. Where SQL cannot reproduce a full
result, as with estimates, ``partial/`` provides the exact values to validate it against.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_MACRO_CALL = re.compile(r"\$(\w+)\(((?:[^()]|\([^()]*\))*)\)")


def statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(job_name: str) -> str:
    """Return a job's reference query as self-contained SQL."""
    return render_query((_SQL_DIR / f"{job_name}.sql").read_text())


def render_query(query: str) -> str:
    """Prepend the shared relations a query depends on as CTEs and expand all macros."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            shared_path = _SQL_DIR / "shared" / f"{dependency}.sql"
            if dependency not in ctes and shared_path.exists():
                add_cte(dependency, shared_path.read_text())
        ctes[name] = sql

    add_cte("answer", query)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return _expand_macros(f"WITH {cte_definitions}\nSELECT * FROM answer")


def _expand_macros(sql: str) -> str:
    def expand_call(macro_call: re.Match) -> str:
        body = (_SQL_DIR / "macros" / f"{macro_call[1]}.sql").read_text()
        return f"({_expand_macros(body.replace('$argument', macro_call[2]))})"

    return _MACRO_CALL.sub(expand_call, sql)
