"""URL lists and quotations, which run on built-in functions alone."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from routewise.llm import quotations, url_lists

START = datetime(2025, 1, 20)


def test_hosts(spark):
    urls = ["https://User@WWW.Example.com.:80/a?b", "ftp://x_y.org#z", "no url", "", None, "http://10.0.0.1/"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_lists.host_of(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["www.example.com", "x_y.org", None, None, None, "10.0.0.1"]


def test_captures_meet_the_entries_of_their_time(spark):
    rng = random.Random(6)
    time = lambda: START + timedelta(hours=rng.randrange(24 * 120))
    domains = ["a.org", "b.a.org", "c.net", "org"]
    entries = [(rng.choice("xy"), rng.choice(domains), rng.random() < 0.6, time()) for _ in range(60)]
    entries += [entries[0], ("x", None, True, START), (None, "a.org", True, START), ("x", "a.org", None, START), ("y", "c.net", True, None)]
    hosts = ["a.org", "B.a.org", "d.b.a.org", "aa.org", "c.net", "other.com"]
    captures = [(i, f"http://{rng.choice(hosts)}/p", time()) for i in range(300)]
    captures += [captures[0], (None, "http://a.org/", START), (900, None, START), (901, "http://a.org/", None)]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp").withColumn("month", F.lit(0)),
        spark.createDataFrame(entries, "list string, domain string, listed boolean, at timestamp"),
    )
    whole = [e for e in entries if None not in e]

    def lists(url, at):
        if url is None or at is None:
            return []
        host, found = url.split("/")[2].lower(), set()
        for name in "xy":
            for domain in domains:
                past = [(e[3], e[2]) for e in whole if e[:2] == (name, domain) and e[3] <= at]
                if past and max(past)[1] and f".{host}".endswith(f".{domain}"):
                    found.add(name)
        return sorted(found)

    rows = got.collect()
    assert sorted((str(r.page_id), r.lists) for r in rows) == sorted((str(i), lists(u, at)) for i, u, at in captures)
    assert all(r.blocked == bool(r.lists) for r in rows)
    assert "Python" not in got._jdf.queryExecution().toString()


def test_empty_tables(spark):
    captures = spark.createDataFrame([], "page_id int, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "list string, domain string, listed boolean, at timestamp")
    assert url_lists.judge_captures(captures, entries).count() == 0
    assert quotations.reply_ordered(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.fixture(scope="module")
def thread(spark):
    """A made-up mail thread: 1 answers 0, 2 starts anew, 3 answers 1 and quotes 0 through it."""
    rows = [
        (1, 0, "user", "Shall we meet?\nAt noon?"),
        (1, 1, "assistant", "> Shall  we meet?\nYes."),
        (1, 2, "user", "Something else > entirely"),
        (1, 3, "user", "> > shall we MEET?\n>Yes.\n> never said\nGood."),
        (1, 4, "user", ">> something else > entirely\nMore."),
        (2, 0, None, None),
        (2, 1, "user", "> Yes.\nElsewhere"),
        (2, 1, "user", "> Yes.\nElsewhere"),
        (2, None, "user", "no turn"),
        (None, 5, "user", "> no thread"),
    ]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_replies_follow_what_they_quote(thread):
    found = quotations.reply_ordered(thread.withColumn("thread", F.lit("clash")))
    rows = [(r.conv_id, r.thread, r.turn, r.reply_to, r.text, r.n_quoted, r.n_linked) for r in found.collect()]
    assert [r for r in rows if r[0] == 1] == [
        (1, 0, 0, None, "Shall we meet?\nAt noon?", 0, 0),
        (1, 0, 1, 0, "Yes.", 1, 1),
        (1, 0, 3, 1, "Good.", 3, 2),
        (1, 2, 2, None, "Something else > entirely", 0, 0),
        (1, 2, 4, 2, "More.", 1, 1),
    ]
    others = sorted((r for r in rows if r[0] != 1), key=str)
    assert others == sorted(
        [(2, 0, 0, None, "", 0, 0), *[(2, 1, 1, None, "Elsewhere", 1, 0)] * 2, (2, None, None, None, "no turn", 0, 0), (None, 5, 5, None, "", 0, 0)], key=str
    )
    assert "Python" not in found._jdf.queryExecution().toString()


def test_quotes_are_found_however_their_lines_break(spark):
    """Every way to wrap a quote links it like the unwrapped one."""
    rng = random.Random(3)
    words = "the old mill by the river will open again. who has the key? nobody knows yet! ask at the inn".split()
    rows, want = [], {}
    for conv in range(40):  # made-up mails
        said = " ".join(words[conv % 5 :])
        wrapped = "".join(w + rng.choice([" ", " ", "\n"]) for w in said.split()).strip()
        quote = "".join(w + rng.choice([" ", " ", "\n> "]) for w in said.split()).strip().removesuffix("\n>")
        rows += [(conv, 0, "user", wrapped), (conv, 1, "user", "Unrelated."), (conv, 2, "user", f"On Monday Ann wrote:\n> {quote}\nOn it: she wrote:")]
        want[conv] = (0, "On it: she wrote:")
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).where("turn = 2")
    assert {r.conv_id: (r.reply_to, r.text) for r in found.collect()} == want
    assert all(r.n_linked == r.n_quoted for r in found.collect())
