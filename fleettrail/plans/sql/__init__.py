"""DuckDB reference queries for the jobs, run against views named after the input tables.

`NAME.sql` corresponds to the job of that name with its default parameters. The queries favour
obvious correctness over performance; tests compare job output against them. A `${NAME}`
placeholder expands to another query or to a fragment in `parts/`.
"""

import re
from importlib.resources import files


def sql_equivalents() -> dict[str, str]:
    """Return the fully expanded SQL for each job that has a reference query."""
    queries = _read(files(__name__))
    fragments = _read(files(__name__) / "parts")
    templates = queries | fragments

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)}", lambda match: expand_template(match[1]), templates[name]
        )

    return {name: expand_template(name) for name in sorted(queries)}


def _read(directory) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in directory.iterdir()
        if file.name.endswith(".sql")
    }
