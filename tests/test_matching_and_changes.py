"""Record matching, extract changes, study sessions and upload batches against plain computations."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from samples import sf_dir

from trasloco.operators.differences import changed_rows, range_sums
from trasloco.plans.materials import build_upload_batches
from trasloco.plans.matching import build_possible_duplicates, people_records
from trasloco.sources.tables import read_table


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def pairs_by_hand(records):
    found = {}
    for x, y in combinations(sorted(records, key=lambda r: r["key"]), 2):
        codes, mails = ([(r[c] or "").strip() for r in (x, y)] for c in ("tax_code", "email"))
        codes, mails = [c.upper() for c in codes], [m.lower() for m in mails]
        names = [re.sub(r"\s+", " ", f"{r['firstname']} {r['lastname']}").strip().lower() for r in (x, y)]
        code = all(re.fullmatch(r"[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]", c, re.ASCII) for c in codes) and sum(a != b for a, b in zip(*codes)) <= 1
        mail = mails[0] == mails[1] and re.fullmatch(r"[A-Za-z0-9._%&'+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", mails[0]) and one_edit(*names)
        if code or mail:
            found[x["key"], y["key"]] = "both" if code and mail else "tax_code" if code else "email"
    return found


def test_pairs_of_made_up_people(spark):
    rng = random.Random(5)
    code = "RSSMRA80A01H501U"
    people = [(f"p{i}", rng.choice(["Anna", "Ana", "Anà", "Nana", " anna "]), rng.choice(["Rossi", "Rosi", "Rossi Bianchi", "Rosso"]),
               rng.choice([code, code.lower(), code[:-1] + "X", "X" + code[1:], "BNCLCU70B02F205Z", code[:-1], None]),
               rng.choice(["a@b.it", " A@B.it", "c@d.it", "not an address", None])) for i in range(80)]
    records = spark.createDataFrame(people, "key string, firstname string, lastname string, tax_code string, email string")
    found = build_possible_duplicates(records).collect()
    assert {(r["first"], r["second"]): r["rule"] for r in found} == pairs_by_hand(records.collect()) and len(found) == len({(r[0], r[1]) for r in found})


def test_pairs_of_the_extract(spark):
    records = people_records(read_table(spark, sf_dir("odd"), "persona"), "p")
    assert {(r["first"], r["second"]): r["rule"] for r in build_possible_duplicates(records).collect()} == pairs_by_hand(records.collect())


def test_changed_rows_rebuild_the_later_table(spark):
    earlier = {i: (i, i % 7 or None, "x" * (i % 3), None) for i in range(-50, 4000)}
    later = dict(earlier)
    for i in (0, 5, 1023, 1024, 3999):
        del later[i]
    later |= {-9: (-9, None, "", 1.5), 7: (7, 1, "x", None), 2000: (2000, 5, None, None), 9000: (9000, None, None, None)}
    # a null that moves to another column leaves the values in the same order
    earlier[3000], later[3000] = (3000, None, "x", None), (3000, None, None, None)
    schema = "id long, a int, b string, c double"
    tables = [spark.createDataFrame(list(t.values()), schema).repartition(3) for t in (earlier, later)]
    found = {r["id"]: r for r in changed_rows(*tables, "id", size=100).collect()}
    assert {i: r["change"] for i, r in found.items()} == {
        i: "new" if i not in earlier else "gone" if i not in later else "changed" for i in earlier.keys() | later.keys() if earlier.get(i) != later.get(i)}
    assert {i: r["columns"] for i, r in found.items() if r["change"] == "changed"} == {
        i: ",".join(c for c, x, y in zip("_abc", earlier[i], later[i]) if x != y) for i in found if i in earlier and i in later}
    rebuilt = {i: row for i, row in earlier.items() if i not in found} | {i: tuple(r["later"]) for i, r in found.items() if r["change"] != "gone"}
    assert rebuilt == later


def test_equal_ranges_are_not_compared(spark):
    row = spark.createDataFrame([(1, None, 5), (2, 5, None)], "id long, a int, b int")
    swapped = spark.createDataFrame([(1, 5, None), (2, None, 5)], "id long, a int, b int")
    assert changed_rows(row, row, "id").count() == 0 and changed_rows(row, swapped, "id").count() == 2
    assert range_sums(row.limit(0), "id").count() == 0


@pytest.mark.parametrize("limit", [1, 100, 10_000])
def test_upload_batches_keep_their_laws(spark, limit):
    rng = random.Random(limit)
    rows = [(i, i % 5, rng.choice([None, -3, 0, 1, 40, 99, 100, 101, 2500]), rng.choice([True, True, True, False, None])) for i in range(300)]
    files = spark.createDataFrame(rows, "FLDS_id long, FLDS_CMNT_id long, FLDS_dimensione long, FLDS_isFile boolean")
    found = sorted(build_upload_batches(files, limit).collect(), key=lambda r: (r["FLDS_CMNT_id"], r["FLDS_id"]))
    assert sorted((r["FLDS_id"], r["bytes"]) for r in found) == [(i, max(size or 0, 0)) for i, _, size, is_file in rows if is_file]
    ids, batches = [r["batch_id"] for r in found], defaultdict(list)
    for r in found:
        batches[r["batch_id"]].append(r["bytes"])
    assert ids == sorted(ids) and sorted(batches) == list(range(len(batches)))
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in batches.values())
    assert len(batches) <= 2 * sum(r["bytes"] for r in found) / limit + 1
    assert build_upload_batches(files.where(F.lit(False)), limit).count() == 0
