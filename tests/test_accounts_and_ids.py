"""Totals by permanent repository id, and stargazers who did nothing else."""

import random

from startide.operators import ingest


def parsed(spark, events):
    """Parsed lines of events made up for the test, all but the last in the first hour."""
    hours = ["2025-03-09-5.json.gz"] * (len(events) - 1) + ["2025-03-09-6.json.gz"]
    rows = [(1, i, hour, event) for i, (hour, event) in enumerate(zip(hours, events))]
    return ingest.parse_lines(spark.createDataFrame(rows, "fetch_id long, line_no long, archive string, line string"))


def test_stars_by_id_follow_renames(spark):
    star = '{"type":"WatchEvent","repo":{"id":%s,"name":%s}}'
    lines = [star % x for x in [(7, '"z/old"'), (7, '"z/old"'), (7, "null"), ('"7"', '"a/text"'), ("7.0", '"a/b"'), ("7e0", '"a/b"'),
                                (8, '""'), (9223372036854775808, '"a/wide"'), (7, '"a/new"')]]
    got = {tuple(r) for r in ingest.stars_by_repo_id(parsed(spark, ["{bad", *lines])).collect()}
    assert got == {(7, "a/new", 2, 4), (8, None, 0, 1)}


def test_one_off_accounts(spark):
    event = '{"id":%s,"type":"%s","actor":{"login":"%s"},"repo":{"name":"%s"}}'
    lines = [event % x for x in [
        ('"1"', "WatchEvent", "once", "a/x"), ('"1"', "WatchEvent", "once", "a/x"), ('"2"', "WatchEvent", "busy", "a/x"),
        ('"3"', "PushEvent", "busy", "b/y"), ("4", "WatchEvent", "unnumbered", "a/x"), ("5", "WatchEvent", "twice", "b/y"),
        ("5", "WatchEvent", "twice", "b/y"), ('"6"', "WatchEvent", "", "c/z"), ('"7"', "WatchEvent", "mixed", "b/y"),
        ("8", "PushEvent", "mixed", "b/y")]]
    got = {tuple(r) for r in ingest.one_off_stargazers(parsed(spark, lines)).collect()}
    assert got == {("a/x", 3, 2), ("b/y", 2, 0)}


def test_related_repositories_equal_brute_force_in_any_blocks(spark):
    rng = random.Random(4)
    fans = {f"r/{i}": {f"u{rng.randrange(12)}" for _ in range(rng.randrange(1, 9))} | {"stars-all"} for i in range(25)}
    event = '{"id":"1","type":"WatchEvent","actor":{"login":"%s"},"repo":{"name":"%s"}}'
    lines = parsed(spark, [event % (who, repo) for repo, found in fans.items() for who in sorted(found)] * 2)
    want = set()
    for repo, own in fans.items():
        near = sorted((-len(own & x) / len(own | x), other) for other, x in fans.items() if other != repo and len(own & x) > 1)
        want |= {(repo, i + 1, other, len(own & fans[other]), -s) for i, (s, other) in enumerate(near[:10])}
    assert want == {tuple(r) for r in ingest.related_repos(lines).collect()} == {tuple(r) for r in ingest.related_repos(lines, block=4).collect()}
