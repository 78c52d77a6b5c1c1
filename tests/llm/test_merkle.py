"""Merkle manifests against plain hashing. All records are made up for the tests."""

import hashlib

import pytest

from spendstate.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(level):
    """The root of ``level`` and the siblings on each one's path, concatenated."""
    siblings, place = [""] * len(level), list(range(len(level)))
    while len(level) > 1:
        for i, at in enumerate(place):
            first = at - at % 3
            siblings[i] += "".join(level[first:at] + level[at + 1 : first + 3])
            place[i] = at // 3
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], siblings


def plain_manifest(leaves):
    """(subroot, root, siblings) of each (family, place, digest), in order."""
    in_order = sorted(leaves, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    families = {}
    for leaf in in_order:
        families.setdefault(leaf[0], []).append(leaf[2])
    trees = {family: plain_tree(level) for family, level in families.items()}
    root, outer = plain_tree([subroot for subroot, _ in trees.values()])
    found = []
    for (family, (subroot, siblings)), above in zip(trees.items(), outer):
        found += [(d, subroot, root, s + above) for d, s in zip(families[family], siblings)]
    return sorted(found)


SIZES = {
    "one row": {"a": 1},
    "one family": {"a": 85},
    "a large family": {None: 2, "": 1, "a": 400, "é": 9, "z": 10, "\U0001f600": 28},
    "many small families": {f"host{n}": 1 + n % 3 for n in range(150)},
}


@pytest.mark.parametrize("subtree", [3, 9, 3**8])
@pytest.mark.parametrize("sizes", SIZES.values(), ids=SIZES)
def test_proofs_are_those_of_plain_hashing(spark, sizes, subtree):
    leaves = [(f, n, digest(f"{f} {n}")) for f, size in sizes.items() for n in range(size)]
    leaves += leaves[:1]  # a repeated row
    leaves.append((leaves[0][0], None, digest("no place")))
    df = spark.createDataFrame([(*leaf, leaf[2], "x") for leaf in leaves], "family string, place int, digest string, claimed string, root string")
    found = merkle.manifest(df.repartition(5), subtree).collect()
    got = [(r["digest"], r["subroot"], r["root"], "".join(r["proof"]).replace("*", "")) for r in found]
    assert sorted(got) == plain_manifest(leaves)
    assert all(r["folded"] == r["root"] and merkle.fold(r["digest"], r["proof"]) == r["root"] for r in found)


def test_changed_records_lead_to_another_root(spark):
    leaves = [("a", n, digest(str(n)), digest("changed") if n == 3 else None if n == 4 else digest(str(n))) for n in range(20)]
    df = spark.createDataFrame(leaves, "family string, place int, digest string, claimed string")
    found = {r["place"]: r for r in merkle.manifest(df).collect()}
    assert found[3]["folded"] != found[3]["root"] and found[4]["folded"] is None
    assert all(r["folded"] == r["root"] for n, r in found.items() if n not in (3, 4))
    assert merkle.manifest(df.where("false")).count() == 0


def test_record_digests_keep_fields_apart(spark):
    row = spark.createDataFrame([(12, "é\n", None, "")], "a int, b string, c string, d string")
    assert row.select(merkle.record_digest("a", "b", "c", "d")).first()[0] == digest("2:123:é\n-0:")
