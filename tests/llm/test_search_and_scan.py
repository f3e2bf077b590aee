"""Nearest vectors, license scans and token files, on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from stayflow.llm.licenses import TEMPLATES, scan_licenses
from stayflow.llm.nearest import nearest_vectors, rotated
from stayflow.llm.token_files import count_tokens


def brute(rows, asks, k):
    found = {}
    for q, x in rows:
        if asks(q):
            scores = sorted((-float(np.dot(np.array(x, float), np.array(y, float))), i) for i, y in rows if i != q)
            found[q] = [(i, round(-s, 9)) for s, i in scores[:k]]
    return found


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24)) + 0.8 * rng.normal(size=(10, 24))[rng.integers(0, 10, 3000)]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("score", F.lit("x"))
    want = brute(rows, lambda i: i % 20 == 0, 20)
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_lists_are_only_short_when_the_table_is(spark):
    for size in (50, 12):
        points = np.random.default_rng(size).normal(size=(size, 24)).astype(np.float32)
        rows = [(i, p.tolist()) for i, p in enumerate(points)]
        got = {}
        for r in nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert {q: len(ids) for q, ids in got.items()} == {q: min(20, size - 1) for q in range(0, size, 2)}


def test_copies_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(60)] + [(100, [0.0, 1.0, 0.0]), (101, [0.9, 0.1, 0.0])]
    odd = [(200, None), (201, [0.0, 0.0, 0.0]), (202, [1.0, None, 0.0]), (203, [float("nan"), 0.0, 1.0]), (204, [float("inf"), 0.0, 1.0]), (205, [1.0]), (None, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id bigint, embedding array<float>")
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, neighbours=5, probes=8).orderBy("query_id", "rank").collect()
    want = {0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4], 40: [0, 1, 2, 3, 4], 100: [101, 0, 1, 2, 3]}
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(q, k + 1, i) for q, ids in want.items() for k, i in enumerate(ids)]
    assert nearest_vectors(table.where("vec_id > 900"), F.col("vec_id") > 0).count() == 0


def test_the_rotation_keeps_lengths():
    x = np.random.default_rng(2).normal(size=(5, 24))
    y = rotated(x, 3)
    assert y.shape == (5, 32) and np.allclose(np.linalg.norm(y, axis=1), np.sqrt(32) ** 3 * np.linalg.norm(x, axis=1))


def test_notices_and_texts_are_found(texts):
    permission = ("Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above "
                  "copyright notice\nand this permission notice appear in all copies.")
    rows = [(1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose."), (2, f"Title\n\n{permission}\n\nEnd of it"), (3, "the license of this text is unknown"),
            (4, None), (5, ""), (6, "RELEASED under   the MIT license"), (6, "RELEASED under   the MIT license"), (7, "word " * 50_000)]
    got = {(r.doc_id, r.license, r.start, r.end) for r in scan_licenses(texts(rows)).where("dice >= 0.8").collect()}
    whole = (2, "ISC", 0, len(rows[1][1]))  # the text around the paragraph is short, so the whole text matches too
    assert got == {(1, "Apache-2.0", 12, 59), (2, "ISC", 7, 7 + len(permission)), whole, (6, "MIT", 0, 32)}
    assert scan_licenses(texts(rows), templates=[]).count() == 0


def test_related_licenses_are_told_apart(texts):
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
              "either version {} of the License, or (at your option) any later version.")
    rows = [("GPL-2.0", notice.format("program", "General Public License", 2)), ("GPL-3.0", notice.format("program", "General Public License", 3)),
            ("AGPL-3.0", notice.format("program", "Affero General Public License", 3)), ("LGPL-2.1", notice.format("library", "Lesser General Public License", 2.1)),
            ("LGPL-3.0", notice.format("program", "Lesser General Public License", 3))]
    rows += [(name, text) for name, text in TEMPLATES if len(text) > 1000]
    best = {}
    for r in scan_licenses(texts([(i, text) for i, (_, text) in enumerate(rows)])).collect():
        best[r.doc_id] = max(best.get(r.doc_id, (0, 0, "")), (r.dice, r.end - r.start, r.license))
    assert [best[i][2] for i in range(len(rows))] == [name for name, _ in rows]
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "AGPL-3.0"} <= {name for name, _ in rows[5:]}


def test_licenses_are_found_in_comments_and_prose(texts):
    whole = dict(TEMPLATES)
    gpl = next(text for name, text in TEMPLATES if name == "GPL-3.0" and "WARRANTY" in text)
    apache = next(text for name, text in TEMPLATES if name == "Apache-2.0" and "may not use" in text)
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, {i})" for i in range(300))
    header = lambda text, sign: "\n".join(f"{sign} {line}".rstrip() for line in text.splitlines())
    wrapped = gpl.replace(". ", ".\n\n").replace(" the ", " the\n")
    prose = "We wrote this tool for ourselves and now give it away. {} Questions are welcome, and so are stories about how it is used at your place."
    rows = [("MIT", header("Copyright (c) 2020 Somebody\n\n" + whole["MIT"], "#") + "\n" + code), ("GPL-3.0", header(wrapped, " *") + "\n" + code),
            ("Apache-2.0", prose.format(apache)), ("MIT", prose.format("It is released under the MIT License.")), (None, prose.format("It is licensed under the Apache License, Version 1.1.")), (None, code)]
    got = {}
    for r in scan_licenses(texts([(i, text) for i, (_, text) in enumerate(rows)])).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    assert got == {i: {name} for i, (name, _) in enumerate(rows) if name}


def test_documents_run_across_files(spark, tmp_path):
    files = [[1, 2, 9, 3], [4], [], [9, 9, 5], [6, 9], [7]]
    for i, ids in enumerate(files):
        (tmp_path / f"part-{i}").write_bytes(np.array(ids, "<u2").tobytes())
    got = sorted(tuple(r) for r in count_tokens(spark, str(tmp_path), 9).collect())
    assert got == [(0, 0, 2), (1, 3, 2), (2, 6, 0), (3, 7, 2), (4, 10, 1)]


def test_files_larger_than_a_block(spark, tmp_path):
    places = [5, 6, (1 << 26) - 1, 1 << 26, (1 << 30) + 70]  # of the separators, in a sparse file of over 2 GB
    with open(tmp_path / "a b", "wb") as file:
        for place in places:
            file.seek(2 * place)
            file.write(np.array([9], "<u2").tobytes())
        file.truncate(2 * ((1 << 30) + 100))
    (tmp_path / "c").write_bytes(np.array([1, 9, 2], "<u2").tobytes())
    ends = [*places, (1 << 30) + 101, (1 << 30) + 103]
    starts = [0, *(e + 1 for e in ends[:-1])]
    got = sorted(tuple(r) for r in count_tokens(spark, str(tmp_path), 9).collect())
    assert got == [(i, a, b - a) for i, (a, b) in enumerate(zip(starts, ends))]


def test_random_streams_equal_a_plain_split(spark, tmp_path):
    rng = np.random.default_rng(4)
    for case in range(3):
        ids, folder = rng.integers(0, 12, 5000), tmp_path / str(case)
        folder.mkdir()
        for i, part in enumerate(np.split(ids, np.sort(rng.integers(0, 5000, 7)))):
            (folder / f"part-{i}").write_bytes(part.astype("<u4").tobytes())
        parts = " ".join(map(str, ids)).replace("11", "|").split("|")
        want = [len(p.split()) for p in parts]
        want = want[:-1] if want[-1] == 0 else want
        for size in (1 << 20, 999):
            got = [r.n_tokens for r in count_tokens(spark, str(folder), 11, "<u4", size).orderBy("document").collect()]
            assert got == want
