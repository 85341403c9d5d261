"""The Merkle manifest against a version that hashes lists, on rows made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from carlake.llm import jobs, manifest
from carlake.session import new_run_folder
from carlake.sources.store import Warehouse

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    return hashed(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row[0], row[3], row[2], row[4], text)])


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings_of(levels, place):
    found = []
    for level in levels[:-1]:
        start = place // 8 * 8
        found.append((level[start:place], level[place + 1 : start + 8]))
        place //= 8
    return found


def listed_manifest(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1]))):
        trees.setdefault(row[2], []).append(row)
    languages = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    levels = {name: levels_of([leaf_of(row, row[1]) for row in trees[name]]) for name in languages}
    tops = levels_of([levels[name][-1][0] for name in languages])
    for number, name in enumerate(languages):
        for place, row in enumerate(trees[name]):
            proof = siblings_of(levels[name], place) + siblings_of(tops, number)
            lowered = row[1] is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            node = leaf_of(row, row[1].translate(LOWER) if lowered else row[1])
            for before, after in proof:
                node = hashed(*before, node, *after)
            yield (str(row[0]), leaf_of(row, row[1]), levels[name][-1][0], tops[-1][0], hashed(*[x for pair in proof for side in pair for x in side]),
                   node, node == tops[-1][0])


@pytest.mark.parametrize("languages", [["aa"], ["aa", None, "bb", "é"], [f"l{k}" for k in range(11)]])
def test_manifest_equals_the_listed_one(spark, tmp_path, languages):
    rows = [(k, None if k % 9 == 4 else f"Text É{k} " * (k % 5), languages[k % 3 * (k % 2) % len(languages)], None if k % 7 == 0 else "s", k) for k in range(150)]
    rows += [(500 + k, "One", name, "s", 3) for k, name in enumerate(languages)] + [rows[3], (3, "Another text", rows[3][2], "s", 1), (None, "No id", languages[0], "s", 5)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(listed_manifest(rows))
    assert {r.verified for r in got} == {True, False}


def test_one_row_no_row_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "x", "t", 7, 8)], "id long, leaf string, tree string, place long, root long")
    store = Warehouse(spark, new_run_folder(spark, "manifest_test"))
    found = manifest.merkle_manifest(rows, store, "tree", "id", "leaf")
    assert found.columns == ["id", "leaf", "tree", "place", "subroot", "root", "proof"]
    assert tuple(found.first()) == (1, "x", "t", 7, "x", "x", [])
    assert manifest.merkle_manifest(rows.limit(0), store, "tree", "id", "leaf").select(manifest.folded(F.col("leaf"), F.col("proof"))).count() == 0
