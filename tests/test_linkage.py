"""Record linkage of customers against a comparison of all pairs, on made-up names."""

from __future__ import annotations

import datetime as dt
import random

from vaultline.operators import linkage
from vaultline.plans import jobs

SCHEMA = "customer_id string, full_name string, dob date, email string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def direct(rows: list[tuple]) -> set[tuple]:
    """All pairs compared, groups by following links."""
    def name(text):
        parts = (text or "").split(",")
        return " ".join((f"{parts[1]} {parts[0]}" if len(parts) == 2 else text or "").lower().split())

    people = [(i, name(n), d, e) for i, n, d, e in rows if i is not None and name(n)]
    links = {p[0]: [] for p in people}
    for a in people:
        for b in people:
            same_dob, same_email = a[2] is not None and a[2] == b[2], bool(a[3]) and a[3] == b[3]
            if a[0] != b[0] and (same_dob or same_email) and (d := distance(a[1], b[1])) <= 2:
                links[a[0]].append((d, b[0], same_dob, same_email))
    out = set()
    for start in links:
        group, todo = {start}, [start]
        while todo:
            new = {i for _, i, _, _ in links[todo.pop()]} - group
            group |= new
            todo += new
        if len(group) > 1:
            d, match, same_dob, same_email = min(links[start])
            out.add((start, min(group), len(group), match, d, same_dob, same_email))
    return out


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    days, rows = [dt.date(1980, 1, d) for d in range(1, 6)], []
    for i in range(260):
        text = "".join(rng.choice("ab é") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 13])))
        for _ in range(rng.randrange(3)):  # misspellings of the same name
            at = rng.randrange(len(text) + 1)
            rows.append((f"C{len(rows)}", text, rng.choice([None, *days]), rng.choice([None, "", "x@example.test", f"{i}@example.test"])))
            text = text[:at] + rng.choice(["", "a", "ß"]) + text[at + rng.randrange(2) :]
    rows += [(None, "ab ab", days[0], None), ("D1", "Doe,  Jane", days[0], None), ("D2", " jane\tDOE ", days[0], None), ("D3", "a, b, c", days[1], "y"), ("D4", None, days[0], "y")]
    found = {tuple(r) for r in linkage.duplicate_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == direct(rows) and len(found) > 150
    assert ("D1", "D1", 2, "D2", 0, True, False) in found


def test_parts_find_every_name_two_edits_away(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("abc") for _ in range(rng.randrange(1, 12))) for _ in range(400)}
    df = spark.createDataFrame([("x", n) for n in names], "shared string, name string")
    found = {(r.name, r.other, r.distance) for r in linkage.similar_names(df).collect()}
    assert found == {(a, b, d) for a in names for b in names if a != b and (d := distance(a, b)) <= 2}


def test_no_customers(spark):
    assert linkage.duplicate_customers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_landed_customers(spark, odd):
    found = jobs.duplicate_customers(spark, odd).collect()
    assert all(r.group_id <= r.customer_id != r.match_id and r.group_size > 1 and (r.same_dob or r.same_email) for r in found)
