"""How friend groups change with later deliveries of user rows."""

import pytest
from reference import data_dir, rows

from revlens.plans import group_churn
from revlens.sources import raw

UPDATES = "delivery long, user_id string, friends string"


def _friends(text):
    return [t.strip(" ") for t in text.split(",") if t != "None"] if text is not None else []


def _by_hand(users, updates):
    """The report from a union-find over one row after another."""
    parent = {}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    def add(user, friends):
        for v in [user, *_friends(friends)]:
            parent.setdefault(v, v)
            parent[root(v)] = root(user)

    def state():
        found = {}
        for v in parent:
            found.setdefault(root(v), set()).add(v)
        return list(found.values())

    for user, friends in users:
        if user is not None:
            add(user, friends)
    report = []
    for delivery in sorted({d for d, _, _ in updates}):
        before, known = state(), len(parent)
        for d, user, friends in updates:
            if d == delivery and user is not None:
                add(user, friends)
        after = state()
        standing = {}
        for group in before:
            standing.setdefault(root(next(iter(group))), []).append(group)
        merged = sum(len(g) for g in standing.values() if len(g) > 1)
        report.append((delivery, len(parent) - known, merged, len(after), max(map(len, after), default=0)))
    return report


USERS = [("a", "b"), ("c", "None"), ("d", "e, f"), ("g", None), (None, "a, g"), ("h", "h")]
CASES = {
    "merge three, then nothing, then newcomers": [
        (1, "a", "c, d"), (1, "a", "c, d"), (3, "a", "None"), (7, "x", "y"), (7, "z", None), (7, "x", "z"),
    ],
    "a newcomer joins two groups": [(2, "n", "a,g"), (2, "n", "None"), (4, "c", "n")],
    "a delivery without usable users": [(1, None, "a, c"), (2, "c", "")],
    "none": [],
}


@pytest.mark.parametrize("name", CASES)
def test_small_deliveries(spark, tmp_path, name):
    users = spark.createDataFrame(USERS, "user_id string, friends string")
    updates = spark.createDataFrame(CASES[name], UPDATES)
    assert rows(group_churn.churn(users, updates, str(tmp_path / "state"))) == _by_hand(USERS, CASES[name])


def test_no_users_at_first(spark, tmp_path):
    users = spark.createDataFrame([], "user_id string, friends string")
    updates = spark.createDataFrame([(1, "a", "b"), (2, "c", "b")], UPDATES)
    assert rows(group_churn.churn(users, updates, str(tmp_path / "state"))) == [(1, 2, 0, 1, 2), (2, 1, 0, 1, 3)]


def test_delivered_tables(spark, tmp_path):
    folder = data_dir("odd")
    users, updates = raw.scan_users(spark, folder), raw.read_user_updates(spark, folder)
    state = str(tmp_path / "state")
    got = rows(group_churn.friend_group_churn(spark, folder, state_dir=state))
    assert got == _by_hand(rows(users), rows(updates.select("delivery", "user_id", "friends")))
    # Started again on finished state, the job only reads it.
    assert rows(group_churn.friend_group_churn(spark, folder, state_dir=state)) == got
