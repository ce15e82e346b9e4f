"""Reference SQL (DuckDB dialect) stating what each job returns, one ``<job>.sql`` file per job.

The SQL reads views named after the tables (``tweets``, ``tweet_user``, ``stopwords``,
``lexicon``) and is used by the tests to check the Spark jobs on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text for every ``.sql`` file in this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
