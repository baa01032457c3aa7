"""Friend-list parsing, the friend graph, friend groups, hops and the largest clique."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from reference import data_dir, duck, rows

from revlens.operators import cliques, components as cc, friends as fr
from revlens.operators.communities import communities, next_labels
from revlens.plans import groups, groups_sql

USERS = "user_id string, friends string"


def _users(spark, mapping):
    return spark.createDataFrame(list(mapping.items()) if isinstance(mapping, dict) else mapping, USERS)


def _sizes(spark, users, tmp_path):
    return dict(rows(groups.groups_from_users(users, str(tmp_path / "state"))))


GROUP_CASES = [
    ({"a": "c, d", "b": "None", "c": "a", "d": "c"}, {"a": 3, "b": 1}),
    ({"a": "b", "b": "None", "c": "b"}, {"a": 3}),
    ({"a": "b,None"}, {"a": 2}),
    ({"a": "b, None"}, {"None": 3}),
    ({"a": "", "b": "c,"}, {"": 4}),
    ({"a": None, "b": "b"}, {"a": 1, "b": 1}),
    ({"a": "x, x", "b": "x"}, {"a": 3}),
    # Tabs are not trimmed, so "\tc" is a different vertex from "c"; a tab sorts first.
    ({"a": "b,\tc", "c": "None"}, {"\tc": 3, "c": 1}),
]


@pytest.mark.parametrize("users,expected", GROUP_CASES)
def test_group_cases(spark, tmp_path, users, expected):
    assert _sizes(spark, _users(spark, users), tmp_path) == expected


def test_null_user_and_repeated_rows(spark, tmp_path):
    users = _users(spark, [("a", "b"), ("a", "b"), (None, "a, z"), ("c", None)])
    assert _sizes(spark, users, tmp_path) == {"a": 2, "c": 1}


def test_empty_input(spark, tmp_path):
    assert _sizes(spark, _users(spark, []), tmp_path) == {}


def test_array_input_equals_text_input(spark, tmp_path):
    text = _users(spark, {"a": "c, d", "b": "None", "c": "a", "d": "c", "e": "", "f": None, "g": "x, None"})
    arrays = fr.user_adjacency(text)
    assert dict(arrays.select("user_id", "friends").collect())["a"] == ["c", " d"]
    assert _sizes(spark, arrays, tmp_path / "arr") == _sizes(spark, text, tmp_path / "txt")


def test_adjacency_round_trip(spark):
    texts = ["a, b", "None", "", "a,", "x,,y ,", None]
    users = _users(spark, [(f"u{i}", t) for i, t in enumerate(texts)])
    got = {r["user_id"]: r["friends"] for r in fr.user_adjacency(users).collect()}
    assert got["u0"] == ["a", " b"] and got["u1"] == ["None"] and got["u2"] == [""] and got["u3"] == ["a", ""]
    assert got["u5"] is None
    for i, t in enumerate(texts):
        if t is not None:
            assert ",".join(got[f"u{i}"]) == t


def test_edge_quality_and_token_report(spark):
    # Made-up friend lists with every oddity the parser must handle.
    users = _users(spark, [("a", "b, None,None, ,a, b"), ("b", None), ("c", "None"), ("d", "e\t, ")])
    edges = fr.friend_edges(users)
    assert sorted(rows(edges)) == [("a", ""), ("a", "None"), ("a", "a"), ("a", "b"), ("d", ""), ("d", "e\t")]
    assert rows(fr.edge_quality_counts(edges)) == [(0, 1)]
    report = fr.friend_token_report(users).first().asDict()
    assert report == {
        "null_lists": 1, "tokens": 9, "none_dropped": 2, "none_kept": 1,
        "empty_tokens": 2, "self_tokens": 1, "repeated_tokens": 1,
    }


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, tmp_path, seed):
    rnd = random.Random(seed)
    n = rnd.randint(20, 80)
    ids = [f"v{rnd.randint(0, 10**6):07d}" for _ in range(n)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(rnd.randint(0, n))]
    vdf = spark.createDataFrame([(v,) for v in set(ids)], "id string")
    edf = spark.createDataFrame(edges or [("v", "v")], "src string, dst string")
    if not edges:
        edf = edf.limit(0)
    got = dict(rows(cc.connected_components(vdf, edf, str(tmp_path / "cc"))))
    assert got == _union_find(set(ids), edges)


def test_long_path_and_large_star(spark, tmp_path):
    path = [(f"p{i:04d}", f"p{i + 1:04d}") for i in range(999)]
    star = [("s0000", f"s{i:04d}") for i in range(1, 600)] + [(f"s{i:04d}", "t") for i in range(600, 900)]
    edges = path[::-1] + star
    vertices = {v for e in edges for v in e}
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    state = str(tmp_path / "cc")
    got = dict(rows(cc.connected_components(vdf, edf, state)))
    assert got == _union_find(vertices, edges)
    assert cc.rounds_used(spark, state) <= 20


def test_components_resume_after_stop(spark, tmp_path):
    edges = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(300)]
    vdf = spark.createDataFrame([(v,) for e in edges for v in e], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    state = str(tmp_path / "cc")
    with pytest.raises(RuntimeError):
        cc.connected_components(vdf, edf, state, max_rounds=1)
    stopped_at = cc.rounds_used(spark, state)
    assert stopped_at == 1
    got = dict(rows(cc.connected_components(vdf, edf, state)))
    assert set(got.values()) == {"p000"} and len(got) == 301
    assert cc.rounds_used(spark, state) > stopped_at
    other = spark.createDataFrame([("q", "r")], "src string, dst string")
    with pytest.raises(ValueError):
        cc.connected_components(vdf, other, state)


class _Stopped(Exception):
    """Raised in place of a write, as if the job had been stopped there."""


def _stop_at_write(monkeypatch, nth):
    from pyspark.sql.readwriter import DataFrameWriter

    write, count = DataFrameWriter.parquet, iter(range(1, 10_000))

    def parquet(self, path, *args, **kwargs):
        if next(count) == nth:
            raise _Stopped
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


@pytest.mark.parametrize("nth", [1, 2, 3, 4, 6, 9])
def test_components_resume_after_a_stop_at_any_write(spark, tmp_path, monkeypatch, nth):
    edges = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(40)]
    vdf = spark.createDataFrame([(v,) for e in edges for v in e], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    with monkeypatch.context() as patched, pytest.raises(_Stopped):
        _stop_at_write(patched, nth)
        cc.connected_components(vdf, edf, str(tmp_path / "cc"))
    got = dict(rows(cc.connected_components(vdf, edf, str(tmp_path / "cc"))))
    assert set(got.values()) == {"p00"} and len(got) == 41


def test_a_hub_is_split_over_tasks(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        pairs = spark.range(2, 60_000).selectExpr("id AS src", "if(id % 10 = 0, id - 1, 1) AS dst")
        pairs.repartition(8).write.parquet(str(tmp_path / "edges"))
        edges = spark.read.parquet(str(tmp_path / "edges"))
        edges.groupBy(F.col("src").alias("__u")).agg(F.min("dst").alias("__m")).write.parquet(str(tmp_path / "nearest"))
        moved = cc.repointed(edges, spark.read.parquet(str(tmp_path / "nearest")))
        assert moved.groupBy().count().first()[0] == 59_998
        moved.collect()
        assert "skew" in moved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_hops_are_shortest_paths(spark, tmp_path):
    users = _users(spark, {"a": "b, c", "b": "d", "d": "e", "c": "e", "f": "None", "e": "a"})
    graph = groups.build_graph(users, str(tmp_path / "g"))
    levels = cc.hops_from_labels(groups.membership_of(graph), graph.edges, str(tmp_path / "h"))
    result = {r["id"]: (r["component"], r["hops"]) for r in levels.collect()}
    assert result == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 1), "e": ("a", 1), "d": ("a", 2), "f": ("f", 0)}


def test_hops_laws_on_tables(spark, tmp_path):
    folder = data_dir("sf0.01")
    levels = groups.friend_hops_from_label(spark, folder, state_dir=str(tmp_path / "s"))
    result = {r["id"]: (r["component"], r["hops"]) for r in levels.collect()}
    members = dict(duck(folder).execute(groups_sql.FRIEND_GROUP_MEMBERSHIP).fetchall())
    assert {k: v[0] for k, v in result.items()} == members
    adjacency = {}
    for a, b in duck(folder).execute(groups_sql.FRIEND_EDGES).fetchall():
        if a != b:
            adjacency.setdefault(a, set()).add(b)
            adjacency.setdefault(b, set()).add(a)
    for v, (label, h) in result.items():
        near = [result[u][1] for u in adjacency.get(v, ())]
        assert all(abs(h - x) <= 1 for x in near)
        if v == label:
            assert h == 0
        else:
            assert h - 1 in near


def _slow_communities(vertices, edges, rounds=30):
    near = {v: {v} for v in vertices}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    label = {v: v for v in vertices}
    for _ in range(rounds):
        counts = {v: Counter(label[u] for u in near[v]) for v in vertices}
        after = {v: min(c, key=lambda x: (-c[x], x)) for v, c in counts.items()}
        if after == label:
            break
        label = after
    first = {}
    for v in sorted(vertices):
        first.setdefault(label[v], v)
    return {v: first[label[v]] for v in vertices}


def test_communities_match_plain_propagation(spark, tmp_path, monkeypatch):
    rnd = random.Random(8)
    # Three planted communities with few friendships between them, a pair and a lone user.
    planted = {f"{c}{i:02d}": c for c in "xyz" for i in range(15)}
    edges = [(a, b) for a in planted for b in planted if a != b and rnd.random() < (0.5 if planted[a] == planted[b] else 0.01)]
    edges += [("x00", "y00"), ("y00", "z00"), ("pair1", "pair2"), ("lone", "lone"), edges[0]]
    vertices = sorted({v for e in edges for v in e})
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    members = cc.connected_components(vdf, edf, str(tmp_path / "cc"))
    with monkeypatch.context() as patched, pytest.raises(_Stopped):
        _stop_at_write(patched, 5)
        communities(vdf, edf, members, str(tmp_path / "c"))
    found = rows(communities(vdf, edf, members, str(tmp_path / "c")))
    assert {v: c for v, _, c in found} == _slow_communities(vertices, edges)
    assert {v: g for v, g, _ in found} == dict(rows(members)) and len(found) == len(vertices)
    assert len({c for v, _, c in found if v in planted}) == 3
    swinging = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")], "src string, dst string")
    four = spark.createDataFrame([(v,) for v in "abcd"], "id string")
    found = rows(communities(four, swinging, cc.connected_components(four, swinging, str(tmp_path / "g")), str(tmp_path / "s")))
    assert {v: c for v, _, c in found} == _slow_communities("abcd", [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")])


def _brute_clique(vertices, edges):
    adj = {v: set() for v in vertices}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    best = (0, [])

    def grow(r, p):
        nonlocal best
        m = sorted(r)
        if r and (len(m) > best[0] or (len(m) == best[0] and m < best[1])):
            best = (len(m), m)
        for u in sorted(p):
            grow(r + [u], {w for w in p & adj[u] if w > u})

    grow([], set(vertices))
    return best


@pytest.mark.parametrize("seed", [4, 5, 6, 7])
def test_largest_clique_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    vs = [f"n{i:02d}" for i in range(rnd.randint(1, 14))]
    es = [(a, b) for a in vs for b in vs if a != b and rnd.random() < 0.3]
    vdf = spark.createDataFrame([(v,) for v in vs], "id string")
    edf = spark.createDataFrame(es or [("n00", "n00")], "src string, dst string")
    got = rows(cliques.largest_clique(vdf, edf))
    size, members = _brute_clique(vs, es)
    assert sorted(m for m, _ in got) == members and {s for _, s in got} == {size}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (groups.friend_edges, groups_sql.FRIEND_EDGES, False),
        (groups.friend_vertices, groups_sql.FRIEND_VERTICES, False),
        (groups.friend_graph_summary, groups_sql.FRIEND_GRAPH_SUMMARY, False),
        (groups.edge_quality_counts, groups_sql.EDGE_QUALITY_COUNTS, False),
        (groups.friend_token_report, groups_sql.FRIEND_TOKEN_REPORT, False),
        (groups.friends_without_user, groups_sql.FRIENDS_WITHOUT_USER, False),
        (groups.friend_group_membership, groups_sql.FRIEND_GROUP_MEMBERSHIP, False),
        (groups.largest_friend_groups, groups_sql.LARGEST_FRIEND_GROUPS, True),
        (groups.largest_component_size, groups_sql.LARGEST_COMPONENT_SIZE, False),
        (groups.group_size_distribution, groups_sql.GROUP_SIZE_DISTRIBUTION, False),
        (groups.largest_group_members, groups_sql.LARGEST_GROUP_MEMBERS, False),
        (groups.harbingers_by_friend_group, groups_sql.HARBINGERS_BY_FRIEND_GROUP, False),
        (groups.harbinger_friends, groups_sql.HARBINGER_FRIENDS, False),
        (groups.user_adjacency, groups_sql.USER_ADJACENCY, False),
        (groups.friend_tokens, groups_sql.FRIEND_TOKENS, False),
        (groups.trimmed_friend_tokens, groups_sql.TRIMMED_FRIEND_TOKENS, False),
        (groups.kept_friend_tokens, groups_sql.KEPT_FRIEND_TOKENS, False),
        (groups.token_space_flags, groups_sql.TOKEN_SPACE_FLAGS, False),
        (groups.edge_endpoints, groups_sql.EDGE_ENDPOINTS, False),
        (groups.vertex_ids_with_repeats, groups_sql.VERTEX_IDS_WITH_REPEATS, False),
        (groups.friend_group_sizes, groups_sql.LARGEST_FRIEND_GROUPS, False),
        (groups.sorted_group_sizes, groups_sql.LARGEST_FRIEND_GROUPS, True),
        (groups.written_group_sizes, groups_sql.WRITTEN_GROUP_SIZES, False),
    ],
)
def test_matches_reference_sql(spark, data, job, sql, ordered):
    folder = data_dir(data)
    got = rows(job(spark, folder))
    want = duck(folder).execute(sql).fetchall()
    if not ordered:
        got, want = sorted(got, key=str), sorted(want, key=str)
    assert got == want


def test_hops_resume_after_stop(spark, tmp_path, monkeypatch):
    chain = {f"p{i:02d}": f"p{i + 1:02d}" for i in range(12)}
    users = _users(spark, {**chain, "q": "None"})
    graph = groups.build_graph(users, str(tmp_path / "g"))
    membership = groups.membership_of(graph)
    state = str(tmp_path / "h")
    with monkeypatch.context() as patched, pytest.raises(_Stopped):
        _stop_at_write(patched, 8)
        cc.hops_from_labels(membership, graph.edges, state)
    resumed = sorted(rows(cc.hops_from_labels(membership, graph.edges, state)))
    fresh = sorted(rows(cc.hops_from_labels(membership, graph.edges, str(tmp_path / "h2"))))
    assert resumed == fresh
    assert dict((i, h) for i, _, h in fresh)["p12"] == 12


def _edges_by_rules(users):
    out = set()
    for user, friends in users:
        if user is None or friends is None:
            continue
        for token in friends.split(","):
            if token != "None":
                out.add((user, token.strip(" ")))
    return out


def test_parsing_matches_rules_on_generated_lists(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    piece = st.sampled_from(["a", "b", "None", " None", "None ", "", " ", "\t", "a b", "Ab", ",", ", "])
    friends = st.one_of(st.none(), st.lists(piece, max_size=8).map("".join))
    users = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), friends), max_size=6)
    batches = []

    @settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
    @given(users)
    def collect(sample):
        batches.append(sample)

    collect()
    # One Spark job over every generated sample, each tagged with its index.
    flat = [(f"{i}|{u}" if u is not None else None, f) for i, s in enumerate(batches) for u, f in s]
    got = set(rows(fr.friend_edges(_users(spark, flat))))
    want = set()
    for i, sample in enumerate(batches):
        want |= {(f"{i}|{u}", d) for u, d in _edges_by_rules(sample)}
    assert got == want


def test_numbering_keeps_string_order_across_partitions(spark):
    import random

    rnd = random.Random(9)
    alphabet = "aAzZ09-_ \té"
    ids = {"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(3000)}
    vertices = spark.createDataFrame([(i,) for i in ids], "id string").repartition(16)
    edges = spark.createDataFrame([], "src string, dst string")
    numbered = cc.number_ids(vertices, edges).collect()
    by_vid = [r["id"] for r in sorted(numbered, key=lambda r: r["vid"])]
    assert by_vid == sorted(ids)
    assert len({r["vid"] for r in numbered}) == len(ids)


def test_what_grows_with_the_graph_is_never_broadcast(spark, capsys):
    pairs = spark.sql("SELECT * FROM VALUES (2L, 1L), (3L, 2L) AS t(src, dst)")
    ids = spark.sql("SELECT * FROM VALUES ('a', 1L), ('b', 2L), ('c', 3L) AS t(id, vid)")
    named = spark.sql("SELECT * FROM VALUES ('b', 'a'), ('c', 'b') AS t(src, dst)")
    nearest = pairs.select(F.col("src").alias("__u"), F.col("dst").alias("__m"))
    labels = ids.select("vid", F.col("vid").alias("label"))
    next_labels(pairs.toDF("vid", "near"), labels).explain()
    cc.repointed(pairs, nearest).explain()
    cc.numbered(named, ids).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 4 and "Broadcast" not in plans
