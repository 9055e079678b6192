"""DuckDB statements that state what some queries return, used to test them.

Each query has its own ``.sql`` file here, named for what it computes.  The
list-page and profile queries share the staging definitions in
``list_page_files.sql`` and ``profile_files.sql``, which are prepended as
common table expressions.  Tables are referenced by their feed names.
"""

from __future__ import annotations

from importlib import resources

_LIST_CTES = ("list_page_files.sql",)
_PROFILE_CTES = ("profile_files.sql",)

# query name -> the shared definitions its statement builds on.
QUERIES = {
    "page_file_owners": _LIST_CTES,
    "list_page_staging": _LIST_CTES,
    "staging_favorite_table": _PROFILE_CTES,
    "fact_anime_list": _LIST_CTES + _PROFILE_CTES,
    "title_stats_from_lists": _LIST_CTES + _PROFILE_CTES,
    "score_histogram_per_title": _LIST_CTES,
    "monthly_watch_starts": _LIST_CTES,
    "duplicate_list_entries": _LIST_CTES,
    "favorites_not_on_list": _LIST_CTES + _PROFILE_CTES,
    "user_list_summary": _LIST_CTES,
    "list_page_gaps": _LIST_CTES,
    "favorite_title_ranking": _LIST_CTES + _PROFILE_CTES,
    "username_case_mismatches": _LIST_CTES + _PROFILE_CTES,
    "users_dimension": _PROFILE_CTES,
    "users_upsert": _PROFILE_CTES,
    "profile_stats_reconciliation": _LIST_CTES + _PROFILE_CTES,
    "page_fetch_hourly_stream": (),
    "response_outcomes_stream": (),
    "fact_change_feed": (),
    "user_profile_history": (),
    "episode_retention": _LIST_CTES,
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def query(name: str) -> str:
    ctes = [_strip_comments(_read(f)).strip().rstrip(",") for f in QUERIES[name]]
    body = _strip_comments(_read(f"{name}.sql")).strip()
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[len("WITH "):]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in QUERIES}
