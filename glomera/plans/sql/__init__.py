"""Reference implementations of the jobs, written as plain DuckDB SQL over the raw extracts.

These definitions favor clarity over scalability, and the tests compare each job's output with its definition.
Each file is named after the result it computes. It may select from other files' results by declaring them as
dependencies on its first line, e.g. ``-- uses: clean_labs, patient_bsa``.
"""

from importlib import resources

_USES_PREFIX = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL definitions, including jobs and shared intermediate steps."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for a definition, with all its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        header = query.partition("\n")[0]
        if header.startswith(_USES_PREFIX):
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{query})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
