"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` folder, one relation per file. They deliberately favour
readability over scalability, and the tests compare the Spark results against them. A file
declares its dependencies on a line such as ``-- uses: claims_clean, rule_flags``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class RelationRegistry:
    """Registry of the relations in the ``*/sql`` folders of the library and any ``extra_roots``."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        files = (file for root in roots for file in root.glob("*/sql/*.sql"))
        self._statements = {
            file.stem: file.read_text(encoding="utf-8") for file in files
        }

    def __contains__(self, name: str) -> bool:
        return name in self._statements

    def __getitem__(self, name: str) -> str:
        """Return a self-contained SQL statement for a relation over the four input tables."""
        ctes = (f"{cte} AS (\n{self._statements[cte]})" for cte in self._in_order(name))
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _in_order(self, name: str) -> list[str]:
        """Return the relation and its transitive dependencies in topological order."""
        match = _USES_PATTERN.search(self._statements[name])
        direct_deps = match.group(1).split(", ") if match else []
        all_deps = [relation for dep in direct_deps for relation in self._in_order(dep)]
        return list(dict.fromkeys([*all_deps, name]))
