"""Toxicity, URL verdicts and chat repair on small inputs made up for the tests."""

import random
from itertools import product

import numpy as np

from helpers_llm import prose
from starloom.llm import role_repair, subword_toxicity, url_rules


def letters(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(words))


def test_unseen_misspellings_are_toxic():
    rng = random.Random(8)
    texts, labels = [letters(rng, 60) for _ in range(400)], np.arange(400) % 4 == 0
    for i in np.flatnonzero(labels):
        words = texts[i].split(" ")
        words[rng.randrange(60)] = rng.choice(["worthless", "stupid"])
        texts[i] = " ".join(words)
    model = subword_toxicity.train(texts, labels.astype(int), 0.25)
    unseen = [letters(rng, 60) for _ in range(50)]
    clean = [model.score(text) for text in unseen]
    toxic = [model.score(f"{text} worthlesss {text}") for text in unseen]
    assert np.mean(np.array(toxic)[:, None] > np.array(clean)[None]) > 0.95
    assert 0 <= model.score(None) == model.score("") <= 1


def test_url_rules_and_mined_verdicts(spark):
    rules = [url_rules.ListedRule("allow", "org", "/"), url_rules.ListedRule("block", "bad.org", "/x/")]
    urls = [f"http://a{i}.org/good/{i}" for i in range(20)] + [f"http://bad.org/x/spam/{i}" for i in range(20)]
    odd = [None, "", "no scheme", "HTTP://Sub.BAD.org/x/1?q=/y", "http://bad.orgs/x/", "http://bad.org", "http://c.net/x/spam/1"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    rows = {row["page_id"] - 40: tuple(row)[1:] for row in url_rules.judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls) + len(odd)
    assert rows[0] == rows[1] == rows[2] == ("", "", None, "allow")
    assert rows[3] == ("sub.bad.org", "/x/1", "bad.org/x/", "block")
    assert rows[4][2] is None and rows[5] == ("bad.org", "", None, rows[5][3])
    assert rows[6] == ("c.net", "/x/spam/1", None, "block")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def cheapest(roles):
    """The least cost over all ways to write the turns."""
    best = np.inf
    for written in product(range(len(role_repair.ROLES)), repeat=len(roles)):
        before, cost = role_repair.START, 0.0
        for role, own in zip(written, roles):
            cost += role_repair.JOINS[before, role][0] + role_repair.label_costs(own)[role]
            before = role
        best = min(best, cost)
    return best


def test_repairs_are_legal_and_cheapest():
    rng = random.Random(9)
    for _ in range(60):
        roles = [rng.choice(["system", "user", "assistant", "tool", None]) for _ in range(rng.randrange(1, 6))]
        costs = np.reshape(role_repair.stretch_costs(tuple(roles)), (-1, role_repair.START + 1))
        assert costs[role_repair.START].min() == cheapest(roles)
        written = []
        for role, action, inserted in role_repair.repair(tuple(roles)):
            written += ([inserted] if inserted else []) + ([role] if action == "turn" else [])
        turns = written[1:] if written[0] == "system" else written
        assert turns == (["user", "assistant"] * len(turns))[: len(turns)]


def test_turns_without_numbers_are_cut_into_stretches(spark, monkeypatch):
    monkeypatch.setattr(role_repair, "STRETCH", 8)
    stretches, costs = spark.sparkContext.accumulator(0), role_repair._costs

    def counted(rows):
        for conv, stretch, found in costs(rows):
            stretches.add(1)
            yield conv, stretch, found

    monkeypatch.setattr(role_repair, "_costs", counted)
    rows = [(None, None, ("user", "assistant")[i % 2], f"t{i}") for i in range(100)] + [(1, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = role_repair.format_conversations(frame).collect()
    lines = [line for row in found for line in row["rendered"].split("\n") if line and not line.startswith("<|")]
    assert sorted(lines) == sorted(row[3] for row in rows)
    assert stretches.value >= 100 // 8


def test_conversations_with_odd_rows(spark):
    rng = random.Random(10)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), prose(rng, 3)) for c in (1, None) for t in range(25)]
    rows += [(2, None, "user", None), (2, 0, "user", "hi"), (2, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")

    def rendered():
        found = role_repair.format_conversations(frame).toPandas().sort_values(["conv_id", "turn"], na_position="first")
        return found.groupby("conv_id", dropna=False).rendered.agg("".join).to_dict(), len(found)

    whole = rendered()
    assert whole[1] == len(rows)
    assert all(text.startswith("<|") and text.endswith("<|end|>\n") for text in whole[0].values())
    assert role_repair.format_conversations(frame.limit(0)).count() == 0
