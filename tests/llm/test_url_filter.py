"""Tests for URL filtering against a list changelog replay. All sites and lists are fictional."""

import random
from datetime import date, datetime, timedelta

from tests.compare import assert_same_rows
from tests.llm.texts import with_clashing_columns
from tillcast.llm.url_filter import filter_captures, validity_intervals


def make_date(day_offset: int) -> date:
    return date(2024, 3, 1) + timedelta(day_offset)


def make_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(day_offset)


def make_entries_df(spark, rows):
    schema = "list_name string, pattern string, action string, listed_on date"
    return spark.createDataFrame(rows, schema)


def make_captures_df(spark, rows):
    schema = "page_id long, url string, fetched_at timestamp_ntz"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_builds_validity_intervals_from_changelog(spark):
    changelog = [
        ("spam", "Bad.example", "block", make_date(1)),
        ("spam", "https://bad.example./", "remove", make_date(5)),
        *(
            ("spam", "bad.example", action, make_date(9))
            for action in ("allow", "block", "remove")
        ),
        (None, "bad.example/a/", "allow", make_date(2)),
        ("spam", None, "block", make_date(1)),
        ("spam", "bad.example", None, make_date(2)),
        ("spam", "bad.example", "ponder", make_date(3)),
        ("spam", "bad.example", "remove", None),
    ]
    expected = [
        ("spam", "bad.example/", "block", make_date(1), make_date(5)),
        ("spam", "bad.example/", "block", make_date(9), None),
        (None, "bad.example/a", "allow", make_date(2), None),
    ]
    assert_same_rows(
        validity_intervals(make_entries_df(spark, changelog * 2)), expected
    )


def test_handles_interval_boundaries_obfuscated_urls_and_edge_case_rows(spark):
    changelog = [
        ("spam", "bad.example", "block", make_date(1)),
        ("spam", "bad.example", "remove", make_date(5)),
        (None, "bad.example/docs", "allow", make_date(2)),
        ("spam", "[::1]", "block", make_date(0)),
    ]
    cases = [
        ("http://bad.example/", make_timestamp(0.99999), "unlisted"),
        ("http://bad.example/", make_timestamp(1), "blocked"),
        ("http://bad.example/", make_timestamp(5), "unlisted"),
        (
            " HTTPS://good.example:pw@WWW.Bad.Example.:8080/x?y#z",
            make_timestamp(3),
            "blocked",
        ),
        ("http://bad.example\\@good.example/", make_timestamp(3), "blocked"),
        ("http://notbad.example/?u=http://bad.example", make_timestamp(3), "unlisted"),
        ("bad.example//docs/a", make_timestamp(3), "allowed"),
        ("bad.example/docs", make_timestamp(1), "blocked"),
        ("bad.example/docs2", make_timestamp(3), "blocked"),
        ("http://bad.example" + "/deep" * 50_000, make_timestamp(3), "blocked"),
        ("http://[::1]:80/", None, "blocked"),
        ("http://bad.example/", None, "unlisted"),
        *(
            (url, make_timestamp(3), "invalid")
            for url in (None, "", "http://", "not a url", "x" * 90_000)
        ),
    ]
    rows = [(None if n % 2 else n, *case) for n, case in enumerate(cases)] * 2
    result_df = filter_captures(
        make_captures_df(spark, [row[:3] for row in rows]),
        make_entries_df(spark, changelog),
    )
    expected = [(*row, row[3] in ("allowed", "unlisted")) for row in rows]
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)


def test_random_histories_match_changelog_replay(spark):
    rng = random.Random(3)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test"]
    paths = ["", "p/", "p/q/", "r/"]
    actions = ["remove", "allow", "block"]
    choice = rng.choice
    changelog = [
        (choice("LM"), choice(hosts), choice(paths), choice(actions), choice(range(40)))
        for _ in range(150)
    ]
    captures = [
        (n, choice(hosts), choice(paths), rng.uniform(-2, 45)) for n in range(600)
    ]

    def replay_changelog(host: str, path: str, fetched_at: float) -> tuple:
        state = {}
        for *key, action, listed_on in sorted(
            changelog, key=lambda row: (row[4], actions.index(row[3]))
        ):
            if (
                listed_on <= fetched_at
                and f".{host}".endswith(f".{key[1]}")
                and path.startswith(key[2])
            ):
                state[*key] = action
        active_rules = [
            (-len(domain), -len(prefix), action != "block", name)
            for (name, domain, prefix), action in state.items()
            if action != "remove"
        ]
        if not active_rules:
            return "unlisted", None
        return "allowed" if min(active_rules)[2] else "blocked", min(active_rules)[3]

    result_df = filter_captures(
        make_captures_df(
            spark,
            [
                (n, f"http://{host}/{path}", make_timestamp(t))
                for n, host, path, t in captures
            ],
        ),
        make_entries_df(
            spark,
            [
                (name, f"{host}/{path}", action, make_date(t))
                for name, host, path, action, t in changelog
            ],
        ),
    )
    expected = [(n, *replay_changelog(*capture)) for n, *capture in captures]
    assert_same_rows(result_df.select("page_id", "verdict", "list_name"), expected)


def test_equivalent_paths_get_the_same_verdict(spark):
    """The URLs are fictional."""
    blocked_paths = [
        "%61ds/top",
        "ads/./top",
        "x/y/z/../../../ads/top/1",
        "../ads/top",
        "x/%2e%2E/ads/top",
        "caf%C3%A9",
        "café",
        "c+%2B",
        "100%",
        "%E9",
    ]
    unlisted_paths = [
        "ads/top/..",
        "ads%2Ftop",
        "%2561ds/top",
        "ads/top%3Fx",
        "c%20%20",
        "%E8",
    ]
    blocklist = ["ads/top", "caf%c3%a9", "c++", "100%", "%E9"]
    changelog_df = spark.createDataFrame(
        [("ads", f"site.example/{path}", "block", "2020-01-01") for path in blocklist],
        "list_name string, pattern string, action string, listed_on string",
    )
    captures_df = spark.createDataFrame(
        [
            (n, f"http://site.example/{path}", None)
            for n, path in enumerate(blocked_paths + unlisted_paths)
        ],
        "page_id long, url string, fetched_at timestamp_ntz",
    )
    verdicts = [
        row.verdict
        for row in filter_captures(captures_df, changelog_df)
        .orderBy("page_id")
        .collect()
    ]
    assert verdicts == ["blocked"] * len(blocked_paths) + ["unlisted"] * len(
        unlisted_paths
    )
