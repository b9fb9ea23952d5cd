"""Stored outputs: dated snapshots replace only their own date, absent sources read as
empty, reports are replaced on rerun. Tables are small ones written for the test."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from turnstile.operators import crawls
from turnstile.plans import listings, trends
from turnstile.sources.csv_files import MISSING_TOKENS, read_csv_table, write_csv
from turnstile.sources.reports import store_parts
from turnstile.sources.tables import SCHEMAS

D = dt.datetime


def _folder(scratch: str, label: str) -> str:
    return f"{scratch}/{label}-{uuid.uuid4().hex[:8]}"


def _land(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_snapshots_replace_only_the_rerun_date(spark, scratch):
    root = _folder(scratch, "snap-tables")
    _land(spark, root, "ticket_cards", [
        (D(2025, 6, 1), "L", None, 1, "A", "https://tix.example/e/a", "Jul 2, 2025", "$10"),
        (D(2025, 6, 1), "L", None, 1, "B", "https://tix.example/e/b", "Jun 20, 2025", "Free"),
    ])
    # No group_cards table has landed: it counts as empty.
    runs = [("2025-06-30", "2025-06-30 00:00:00"), ("2025-07-01", "2025-07-01 00:00:00"), ("2025-07-01", "2025-06-25 00:00:00")]
    rows = listings.listing_snapshots(spark, root, runs).collect()
    by_date = {}
    for r in rows:
        by_date.setdefault(r["snapshot_date"], []).append(r)
    assert sorted(by_date) == [dt.date(2025, 6, 30), dt.date(2025, 7, 1)]
    assert len(by_date[dt.date(2025, 7, 1)]) == 2 and len(by_date[dt.date(2025, 6, 30)]) == 2
    # The rerun of 2025-07-01 (as of 2025-06-25) replaced the first run of that date.
    a = next(r for r in by_date[dt.date(2025, 7, 1)] if r["title"] == "A")
    assert a["days_until_event"] == 7
    assert all(r["is_current"] == (r["snapshot_date"] == dt.date(2025, 7, 1)) for r in rows)


def test_process_listings_writes_table_and_snapshot(spark, scratch):
    root = _folder(scratch, "proc-tables")
    _land(spark, root, "group_cards", [(D(2025, 6, 1), "L", None, 1, None, "https://groups.example/g/1", "2025-07-04", "G")])
    rows = listings.process_listings(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["title"], r["source"], r["price_value"], r["price_category"], r["days_until_event"]) == (
        "Unknown Event", "Meetup", None, "Free", 3
    )


def test_trends_report_rerun_replaces_its_date(spark, scratch):
    root = _folder(scratch, "trend-tables")
    end = dt.date(2025, 7, 1)
    _land(spark, root, "interest_series", [("Concert", "", end - dt.timedelta(days=i), 50 + i, D(2025, 7, 2)) for i in range(5)])
    _land(spark, root, "related_terms", [("Concert", end, "query", "top", 0, "concert tickets", "100", None)])
    first = trends.trends_report(spark, root).collect()
    again = trends.trends_report(spark, root).collect()
    assert len(first) == len(again) == 1
    r = again[0]
    assert r["category"] == "Concert" and len(r["series"]) == 5 and r["related_topics"] is None
    assert [tuple(x) for x in r["related_queries"]["top"]] == [("concert tickets", 100)]


def test_report_of_an_earlier_date_and_of_an_empty_rerun(spark, scratch):
    root, other = _folder(scratch, "report-a"), _folder(scratch, "report-b")
    days = [dt.date(2025, 5, 1) + dt.timedelta(days=i) for i in range(60)]
    for folder, keyword in ((root, "Concert"), (other, "unheard of")):
        _land(spark, folder, "interest_series", [(keyword, "", d, 50, D(2025, 7, 2)) for d in days])
        _land(spark, folder, "related_terms", [("Concert", days[-1], "query", "top", 0, "concert tickets", "100", None)])
    assert len(trends.trends_report(spark, root, "2025-07-01").collect()) == 1
    early = trends.trends_report(spark, root, "2025-06-01").collect()
    assert [str(r["run_date"]) for r in early] == ["2025-06-01"]
    assert trends.trends_report(spark, other, "2025-07-01").collect() == []
    _land(spark, root, "interest_series", [])
    assert trends.trends_report(spark, root, "2025-07-01").collect() == []


def test_csv_keeps_every_value(spark, scratch):
    when = D(2025, 6, 1, 12, 0, 0, 123456)
    rows = [("  padded ", when, 1.5), ("", None, None), (None, when, 0.1), ("NA", when, 2.0), ('a "b",\nc', when, -3.0)]
    table = spark.createDataFrame(rows, "title string, seen timestamp_ntz, price double")
    path = _folder(scratch, "csv")
    write_csv(table, path)
    back = read_csv_table(spark, path, table.schema, missing=())
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_csv_columns_follow_the_header_of_each_file(spark, scratch):
    """Made-up files that order their columns differently, have others, or only a header."""
    folder = Path(_folder(scratch, "csv"))
    folder.mkdir()
    files = {
        "a.csv": 'title,url,price\nA,u1,$5\n"two\nlines, one cell",u2,NULL\n',
        "b.csv": "\ufeffprice,title,extra,url\n$7,B,x,u3\n,,,\n",
        "c.csv": "url\nu4\n",
        "d.csv": "title,price,url\n",
        "e.csv": "",
    }
    for name, text in files.items():
        (folder / name).write_text(text)
    got = read_csv_table(spark, str(folder), "url string, title string, price string").collect()
    want = [("u1", "A", "$5"), ("u2", "two\nlines, one cell", None), ("u3", "B", "$7"), (None, None, None), ("u4", None, None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_landed_csv_is_processed_with_all_missing_texts(spark, scratch):
    root = Path(_folder(scratch, "landed"))
    (root / "tickets").mkdir(parents=True)
    lines = [f"2025-07-02,u{i},{token}" for i, token in enumerate(MISSING_TOKENS)]
    (root / "tickets" / "1.csv").write_text("\n".join(["date,url,title", *lines]))
    (root / "tickets" / "2.csv").write_text("title,price,date,url\nReal,$12.50,2025-07-04,u99\n")
    rows = {r["url"]: r for r in listings.process_landed_csv(spark, str(root / "tickets"), str(root / "groups")).collect()}
    assert len(rows) == len(MISSING_TOKENS) + 1
    assert all(rows[f"u{i}"]["title"] == "Unknown Event" for i in range(len(MISSING_TOKENS)))
    assert (rows["u99"]["title"], rows["u99"]["price_value"], rows["u99"]["event_date"]) == ("Real", 12.5, D(2025, 7, 4))


def test_reach_answers_any_range_and_takes_later_cards(spark, scratch):
    """Made-up cards of two cities; one event shows in both, and some cards land late."""
    path, days = f"{_folder(scratch, 'reach')}/summaries", [D(2025, 6, 1), D(2025, 6, 2), D(2025, 6, 5)]
    for landed in (days[:2], days[1:]):
        root = _folder(scratch, "reach-tables")
        cards = [(day, city, None, 1, None, f"{city if i else 'both'}-{i}-{day.day % 2}", None, None) for day in landed for city in "AB" for i in range(30)]
        for name in ("ticket_cards", "group_cards"):
            _land(spark, root, name, cards)
        listings.add_reach(spark, root, path)
    stored = spark.read.parquet(path)

    def exact(first, last, cities):
        shown = [d.day % 2 for d in days if first <= d.day <= last]
        return len({(city if i else "both", i, odd) for odd in shown for city in cities for i in range(30)})

    for first, last, cities in ((1, 5, "A"), (1, 5, "AB"), (2, 2, "AB"), (3, 4, "A")):
        got = crawls.reach_between(stored, f"2025-06-0{first}", f"2025-06-0{last}", list(cities)).first()["reach"]
        assert abs(got - exact(first, last, cities)) <= 0.05 * got


def test_csv_files_may_have_any_number_of_columns(spark, scratch):
    folder = Path(_folder(scratch, "csv"))
    folder.mkdir()
    names = [f"c{i}" for i in range(300)]
    (folder / "a.csv").write_text("\n".join([",".join(names), ",".join(n.upper() for n in names)]))
    assert [tuple(r) for r in read_csv_table(spark, str(folder), "c299 string, c0 string").collect()] == [("C299", "C0")]


def test_large_tables_are_written_as_several_csv_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("turnstile.sources.csv_files.ROWS_PER_FILE", 10)
    path = _folder(scratch, "csv")
    write_csv(spark.range(25).coalesce(1), path)
    assert len(list(Path(path).glob("*.csv"))) == 3
    assert sorted(r.id for r in read_csv_table(spark, path, "id long").collect()) == list(range(25))


def test_parts_are_written_in_order_and_replaced(spark, scratch):
    path = _folder(scratch, "parts")
    numbers = [5, 1, 4, 2, 3]

    def part(name, values):
        return spark.createDataFrame([(name, v) for v in values], "site string, n int").coalesce(1)

    first = store_parts({"a": part("a", numbers), "b": part("b", [7])}, path, "site")
    assert first.columns == ["site", "n"]
    assert [r["n"] for r in first.where("site = 'a'").collect()] == numbers
    second = store_parts({"a": part("a", []), "b": part("b", [8, 9])}, path, "site")
    assert sorted(map(tuple, second.collect())) == [("b", 8), ("b", 9)]
