"""The feeds read with plain Python, to compute expected results without the library."""

import ast
import json
import re

import pandas as pd

LITERALS = ("aired", "related", "producer", "licensor", "studio", "genre")


def _documents(root, feed):
    """The latest body of every path, if it is a JSON object."""
    table = pd.read_parquet(f"{root}/{feed}.parquet").sort_values("fetched_at", kind="stable")
    for path, body in table.groupby("path")["body"].last().items():
        try:
            document = json.loads(body)
        except ValueError:
            continue
        if isinstance(document, dict):
            yield path.rsplit("/", 1)[-1], document


def raw_entries(root):
    """``(username, entry)`` of every entry that can be staged."""
    for name, document in _documents(root, "animelist_json"):
        owner = re.fullmatch(r"(.*)_0*[1-9][0-9]*\.json", name)
        for entry in document["anime"] if owner and isinstance(document.get("anime"), list) else ():
            required = (entry.get("mal_id"), entry.get("watching_status"), entry.get("is_rewatching"))
            if None not in required and len(entry.get("priority") or "") <= 20:
                yield owner[1], entry


def raw_favorites(root):
    """``(username, animeID)`` of every favourite in a valid profile."""
    for _, profile in _documents(root, "user_json"):
        if profile.get("user_id") is not None and profile.get("username") is not None:
            for favorite in (profile.get("favorites") or {}).get("anime") or ():
                if favorite.get("mal_id") is not None:
                    yield profile["username"], favorite["mal_id"]


def raw_catalog(root):
    """Catalog rows that can be staged, with their literal cells parsed."""
    for row in pd.read_parquet(f"{root}/anime_csv.parquet").to_dict("records"):
        try:
            parsed = {name: ast.literal_eval(row[name]) for name in LITERALS}
        except (ValueError, SyntaxError, TypeError):
            continue
        if all(not isinstance(row[name], str) or len(row[name]) <= 500 for name in ("title", "title_english")):
            yield row | parsed
