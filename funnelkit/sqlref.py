"""Cross-check SQL for the named queries, used to test the Spark jobs.

Each ``plans/sql/<query>.sql`` file states in plain SQL (DuckDB dialect) what
one query returns, over the raw tables registered as views under their
storage names (``website_sessions``, ``website_pageviews``, ``web_orders``,
``order_items``, ``order_item_refunds``, ``products``, ``raw_file_lines``).
A file may start with ``-- uses: a, b`` to build on shared definitions such as
the session hub; those are prepended as common table expressions.  An entry
``name=file`` defines ``name`` from ``file.sql``, so tables parsed from an
upload can stand in for the raw tables of the same name.  Files whose name
starts with ``_`` hold such definitions and are not queries themselves.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "funnelkit.plans.sql"


def _text(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return []


def _split_use(entry: str) -> tuple[str, str]:
    alias, _, source = entry.partition("=")
    return alias.strip(), (source or alias).strip()


def _with_definitions(name: str) -> str:
    text = _text(name)
    order: list[tuple[str, str]] = []

    def visit(alias: str, source: str) -> None:
        if any(a == alias for a, _ in order):
            return
        for entry in _uses(_text(source)):
            visit(*_split_use(entry))
        order.append((alias, source))

    for entry in _uses(text):
        visit(*_split_use(entry))
    if not order:
        return text
    ctes = ",\n".join(f"{a} AS (\n{_strip_uses(_text(src))}\n)" for a, src in order)
    lines = _strip_uses(text).splitlines()
    comments = []
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        comments.append(lines.pop(0))
    body = "\n".join(lines)
    head = "\n".join(comments + [""]) if comments else ""
    if body.lstrip().upper().startswith("WITH "):
        return f"{head}WITH {ctes},\n{body.lstrip()[5:]}"
    return f"{head}WITH {ctes}\n{body}"


def _strip_uses(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).rstrip().rstrip(";")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def sql_for(name: str) -> str:
    """The complete SQL of one query, shared definitions included."""
    return _with_definitions(name)


def all_sql() -> dict[str, str]:
    """Cross-check SQL of every query that has one (shared definitions included)."""
    return {name: sql_for(name) for name in available()}
