"""DuckDB reference SQL for the queries with exact results, written independently of the Spark code.

Each file contains one SELECT over the input tables. It may also reference other files by name, declaring
those dependencies in header lines of the form ``-- uses: silver_prices, silver_news``.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (
                files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
            )
            while sql.startswith(_USES_DIRECTIVE):
                header, sql = sql.split("\n", 1)
                for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
