import random
from datetime import datetime, timedelta

from feedhouse.llm.url_filter import flag_blocked_captures, build_validity_intervals
from feedhouse.sources.scratch import materialize
from tests.llm.support import table, add_conflicting_columns
from tests.support import assert_same_rows

FILTER_RULES = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURES = "url string, fetched_at timestamp_ntz"


def timestamp_at_hour(hour):
    return datetime(2025, 3, 8) + timedelta(hours=hour)


def test_builds_validity_intervals_from_rules(spark):
    rules = [
        ("spam", "A.test", "block", timestamp_at_hour(1)),
        ("spam", "a.test.", "block", timestamp_at_hour(1)),
        ("spam", "https://a.test/", "remove", timestamp_at_hour(5)),
        ("spam", "a.test", "remove", timestamp_at_hour(50)),
        ("spam", "a.test", "allow", timestamp_at_hour(50)),
        ("spam", "a.test", "block", timestamp_at_hour(100)),
        (None, "a.test//X/", "block", timestamp_at_hour(2)),
        ("spam", "b.test", "remove", timestamp_at_hour(0)),
        ("spam", "b.test", "shrug", timestamp_at_hour(1)),
        ("spam", "b.test", None, timestamp_at_hour(1)),
        ("spam", "b.test", "block", None),
        ("spam", None, "block", timestamp_at_hour(1)),
        ("spam", "", "block", timestamp_at_hour(1)),
    ]
    assert_same_rows(
        build_validity_intervals(
            add_conflicting_columns(table(spark, rules, FILTER_RULES))
        ),
        [
            ("spam", "a.test", "block", timestamp_at_hour(1), timestamp_at_hour(5)),
            ("spam", "a.test", "allow", timestamp_at_hour(50), timestamp_at_hour(100)),
            ("spam", "a.test", "block", timestamp_at_hour(100), None),
            (None, "a.test/x", "block", timestamp_at_hour(2), None),
        ],
    )


def test_handles_interval_boundaries_url_variants_and_missing_values(spark):
    rules = [
        ("spam", "a.test", "block", timestamp_at_hour(10)),
        ("spam", "a.test", "remove", timestamp_at_hour(60)),
        ("fine", "a.test/docs", "allow", timestamp_at_hour(0)),
        (None, "10.0.0.1", "block", timestamp_at_hour(0)),
        (None, "[::1]", "block", timestamp_at_hour(0)),
    ]
    expected = [
        (
            "http://a.test/",
            timestamp_at_hour(10) - timedelta(microseconds=1),
            False,
            None,
        ),
        ("http://a.test/", timestamp_at_hour(10), True, "a.test"),
        ("http://a.test/", timestamp_at_hour(10), True, "a.test"),
        ("http://a.test/", timestamp_at_hour(60), False, None),
        (
            " HTTPS://me:pw@WWW.A.test.:8080?x=/docs",
            timestamp_at_hour(20),
            True,
            "a.test",
        ),
        ("http://a.test@b.test/a.test", timestamp_at_hour(20), False, None),
        ("http://nota.test/", timestamp_at_hour(20), False, None),
        ("m.a.test/Docs/page#top", timestamp_at_hour(20), False, "a.test/docs"),
        ("http://a.test/docs2", timestamp_at_hour(20), True, "a.test"),
        (
            f"http://{'x.' * 5000}a.test{'/y' * 50_000}",
            timestamp_at_hour(20),
            True,
            "a.test",
        ),
        ("http://10.0.0.1:80/", timestamp_at_hour(20), True, "10.0.0.1"),
        ("http://[::1]:80/", timestamp_at_hour(20), True, "[::1]"),
        ("http://a.test/", None, False, None),
        (None, timestamp_at_hour(20), False, None),
        ("", timestamp_at_hour(20), False, None),
    ]
    captures = add_conflicting_columns(
        table(spark, [row[:2] for row in expected], CAPTURES)
    )
    flagged_df = flag_blocked_captures(captures, table(spark, rules, FILTER_RULES))
    assert flagged_df.columns == [
        *captures.columns,
        "blocked",
        "list_name",
        "pattern",
        "valid_from",
    ]
    assert_same_rows(
        flagged_df.select("url", "fetched_at", "blocked", "pattern"), expected
    )


def test_random_rule_histories_match_reference_replay(spark, no_python_in_plans):
    rng = random.Random(5)
    hosts = ["hot.test"] * 4 + ["w.hot.test", "b.test", "test"]
    paths = ["", "/p", "/p/q", "/r"]
    actions = ["remove", "allow", "block"]

    def generate_event():
        return (
            rng.choice(hosts),
            rng.choice(paths),
            timestamp_at_hour(rng.randrange(120)),
        )

    history = [
        (rng.choice("xy"), *generate_event(), rng.choice(actions)) for _ in range(200)
    ]
    fetches = [generate_event() for _ in range(1500)]

    def replay_rules(host, path, fetched_at):
        state = {
            (name, h, p): (action, effective_at)
            for name, h, p, effective_at, action in sorted(
                history, key=lambda e: (e[3], actions.index(e[4]))
            )
            if effective_at <= fetched_at
            and f".{host}".endswith(f".{h}")
            and f"{path}/".startswith(f"{p}/")
        }
        candidates = [
            (
                -len(h),
                -len(p),
                action != "block",
                name,
                (action == "block", name, h + p, effective_at),
            )
            for (name, h, p), (action, effective_at) in state.items()
            if action != "remove"
        ]
        best_match = min(candidates)[-1] if candidates else (False, None, None, None)
        return f"http://{host}{path}", fetched_at, *best_match

    expected = [replay_rules(*fetch) for fetch in fetches]
    rules = table(
        spark,
        [(n, h + p, action, effective_at) for n, h, p, effective_at, action in history],
        FILTER_RULES,
    )
    captures = table(spark, [row[:2] for row in expected], CAPTURES)
    assert_same_rows(materialize(flag_blocked_captures(captures, rules)), expected)


def test_empty_tables(spark):
    capture = ("http://a.test", timestamp_at_hour(1))
    rule = ("spam", "a.test", "block", timestamp_at_hour(0))
    unmatched_df = flag_blocked_captures(
        table(spark, [capture], CAPTURES), table(spark, [], FILTER_RULES)
    )
    assert_same_rows(unmatched_df, [(*capture, False, None, None, None)])
    assert (
        flag_blocked_captures(
            unmatched_df.limit(0), table(spark, [rule], FILTER_RULES)
        ).collect()
        == []
    )
