"""Catalog analyses against a brute-force evaluation of the same records."""

import ast
import collections
import decimal
import re

import pandas as pd
import pytest

from starloom.plans import catalog, catalog_analytics

LITERALS = ["aired", "related", "producer", "licensor", "studio", "genre"]


def _records(root):
    table = pd.read_parquet(f"{root}/anime_csv.parquet")
    out = []
    for row in table.to_dict("records"):
        try:
            parsed = {c: ast.literal_eval(row[c]) for c in LITERALS}
        except (ValueError, SyntaxError, TypeError):
            continue
        if any(isinstance(row[c], str) and len(row[c]) > 500 for c in ("title", "title_english")):
            continue
        row = {k: (None if isinstance(v, float) and pd.isna(v) else v) for k, v in row.items()}
        row["parsed"] = parsed
        row["members_int"] = int(row["members"]) if row["members"] is not None else None
        out.append(row)
    return out


def _latest(root):
    best = {}
    for r in _records(root):
        number = int(re.search(r"(\d+)\.csv$", r["file_name"]).group(1))
        key = (number, r["members_int"] if r["members_int"] is not None else -(10**18),
               [-ord(ch) for ch in (r["title"] or "")] + [1])
        if r["animeID"] not in best or key > best[r["animeID"]][0]:
            best[r["animeID"]] = (key, r)
    return {a: r for a, (_, r) in best.items()}


def _by_members(r):
    return (-(r["members_int"] if r["members_int"] is not None else -(10**18)), r["animeID"])


@pytest.fixture(scope="module", params=["medium", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_popular_titles(spark, root):
    latest = sorted(_latest(root).values(), key=_by_members)
    for k in (10, 100):
        expected = [(i + 1, r["animeID"], r["title"], r["members_int"]) for i, r in enumerate(latest[:k])]
        got = [tuple(r) for r in catalog_analytics.popular_titles(spark, root, k).orderBy("rank").collect()]
        assert got == expected


def test_titles_by_season_and_genre(spark, root):
    latest = _latest(root).values()
    seasons = collections.defaultdict(list)
    genres = collections.defaultdict(list)
    for r in latest:
        if r["premiered"] is not None:
            seasons[r["premiered"]].append(r)
        for g in {g["mal_id"] for g in r["parsed"]["genre"]}:
            genres[g].append(r)
    expected = [(s, i + 1, r["animeID"], r["title"], r["members_int"])
                for s, rs in seasons.items() for i, r in enumerate(sorted(rs, key=_by_members)[:3])]
    got = [tuple(r) for r in catalog_analytics.popular_titles_by_season(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    expected = [(g, i + 1, r["animeID"], r["title"], r["members_int"])
                for g, rs in genres.items() for i, r in enumerate(sorted(rs, key=_by_members)[:5])]
    got = [tuple(r) for r in catalog_analytics.top_titles_per_genre(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_season_summary(spark, root):
    seasons = collections.defaultdict(list)
    for r in _latest(root).values():
        if r["premiered"] is not None:
            seasons[r["premiered"]].append(r)
    expected = {}
    for s, rs in seasons.items():
        scores = [decimal.Decimal(r["score"]) for r in rs if r["score"] is not None]
        members = [r["members_int"] for r in rs if r["members_int"] is not None]
        expected[s] = (len(rs), len(scores), float(sum(scores) / len(scores)) if scores else None,
                       sum(members) if members else None)
    got = {r["premiered"]: (r["titles"], r["scored_titles"], r["mean_score"], r["total_members"])
           for r in catalog_analytics.season_summary(spark, root).collect()}
    assert set(got) == set(expected)
    for s, (titles, scored, mean, members) in expected.items():
        assert got[s][0] == titles and got[s][1] == scored and got[s][3] == members
        assert (mean is None and got[s][2] is None) or abs(got[s][2] - mean) < 1e-9


def test_company_mean_score(spark, root):
    per = collections.defaultdict(dict)
    names = collections.defaultdict(list)
    for r in _latest(root).values():
        for role in ("producer", "licensor", "studio"):
            for e in r["parsed"][role]:
                per[(role, e["mal_id"])][r["animeID"]] = r["score"]
                if e["name"] is not None:
                    names[(role, e["mal_id"])].append(e["name"])
    got = {(r["role"], r["company_id"]): r for r in catalog_analytics.company_mean_score(spark, root).collect()}
    assert set(got) == set(per)
    for key, titles in per.items():
        scores = [decimal.Decimal(s) for s in titles.values() if s is not None]
        row = got[key]
        assert row["titles"] == len(titles) and row["scored_titles"] == len(scores)
        assert row["company_name"] == (min(names[key]) if names[key] else None)
        if scores:
            assert abs(row["mean_score"] - float(sum(scores) / len(scores))) < 1e-9
        else:
            assert row["mean_score"] is None


def test_genre_cooccurrence(spark, root):
    per_title = collections.defaultdict(set)
    for r in _records(root):
        per_title[r["animeID"]] |= {g["mal_id"] for g in r["parsed"]["genre"]}
    expected = collections.Counter()
    for ids in per_title.values():
        for a in ids:
            for b in ids:
                if a < b:
                    expected[(a, b)] += 1
    got = {(r["genre_a"], r["genre_b"]): r["titles"] for r in catalog_analytics.genre_cooccurrence(spark, root).collect()}
    assert got == dict(expected)


def test_changed_records(spark, root):
    table = pd.read_parquet(f"{root}/anime_csv.parquet")
    columns = [c for c in table.columns if c not in ("file_name",)]
    expected = {}
    for anime_id, group in table.groupby("animeID"):
        rows = {tuple(None if pd.isna(v) else v for v in row) for row in group[columns].itertuples(index=False)}
        if len(rows) < 2:
            continue
        changed = sorted(c for i, c in enumerate(columns) if len({r[i] for r in rows}) > 1)
        expected[anime_id] = (len(rows), group["file_name"].nunique(), changed)
    got = {r["animeID"]: (r["versions"], r["files"], list(r["changed_columns"]))
           for r in catalog_analytics.changed_catalog_records(spark, root).collect()}
    assert got == expected


def test_latest_title_records_count_all_rows(spark, root):
    table = pd.read_parquet(f"{root}/anime_csv.parquet")
    counts = table.groupby("animeID").size().to_dict()
    latest = _latest(root)
    got = {r["animeID"]: (r["records"], r["file_name"], r["members"]) for r in catalog.latest_title_records(spark, root).collect()}
    assert set(got) == set(latest)
    for a, r in latest.items():
        assert got[a] == (counts[a], r["file_name"], r["members_int"])
