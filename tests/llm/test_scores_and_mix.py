"""Toxicity on held-out texts, licence rules, and the mix against its targets.  Insults are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from brute import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from linkpulse.llm import licenses, mixing, toxicity


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = prose(rng, rng.randint(20, 150)).split()
        if i % 4 == 0:
            for _ in range(max(2, len(words) // 25)):
                words.insert(rng.randrange(len(words)), rng.choice(["zwickfrog", "plonkhead", "grubsnout"]))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_toxicity_on_held_out_texts(spark):
    texts, labels = made_up_texts(800)
    docs = documents(spark, texts + ODD_TEXTS)
    table = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity_report(docs, table).collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    seen = Counter((r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id < len(labels))
    assert seen[1, 1] >= 0.9 * (seen[1, 1] + seen[0, 1]) and seen[1, 0] <= 0.05 * (seen[1, 0] + seen[0, 0])
    assert toxicity.without_toxic(docs, table).columns == docs.columns


def test_toxicity_without_labels(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.toxicity_report(docs, none).collect()} == {0.5}


def test_licences(spark):
    bsd = [licenses.SENTENCES[s].capitalize() + "." for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = ODD_TEXTS + ["Some text. Released under the MIT License.", "\n".join(bsd), " ".join(bsd[:3]), bsd[1],
                         'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
                         "A driving licence is needed. No warranty."]
    got = {r.doc_id - len(ODD_TEXTS): r.licenses for r in licenses.license_findings(documents(spark, texts)).collect()}
    assert got == {0: ["MIT"], 1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: [], 4: ["Apache-2.0"]}


def test_text_above_a_notice_does_not_hide_it(spark):
    grant = licenses.SENTENCES["mit-grant"].replace(" copies of", "\n# copies of").replace(" without restriction", "\r\n# without restriction")
    texts = ["# License\nReleased under the MIT License.", "- one item\n- another\nLicensed under CC BY-NC 4.0.\n- more",
             "Notes\nThis work is licensed under the GNU General\n  Public License, version 3.", "Terms:\n# " + grant + ":\n#\n# "
             + licenses.SENTENCES["mit-keep"] + ".", "Released under the MIT\n\nLicense."]
    got = {r.doc_id: r.licenses for r in licenses.license_findings(documents(spark, texts)).collect()}
    assert got == {0: ["MIT"], 1: ["CC-BY-NC-4.0"], 2: ["GPL-3.0-only"], 3: ["MIT"]}


def test_usual_forms_of_notices(spark):
    gnu = ("This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}General Public\n"
           " * License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version.")
    bsd = [licenses.SENTENCES[s] + "." for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    bsd[3] = bsd[3].replace("the copyright holder", "Example Works Inc.")
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Released under the BSD License": ["BSD"], "Licensed under the GNU General Public License, version 3": ["GPL-3.0-only"],
        gnu.format("", 2): ["GPL-2.0-or-later"], gnu.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
        "This server is released under the GNU AGPLv3.": ["AGPL-3.0-only"], "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "\n".join(f"{i}. {s}" for i, s in enumerate(bsd)): ["BSD-3-Clause"], "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["GPL-3.0-only"],
        "Licensed under the GPL\n2. Installation": ["GPL"], "This is not licensed under the MIT License.": None, "Released under MIT supervision": None,
    }
    got = {r.doc_id: r.licenses for r in licenses.license_findings(documents(spark, list(cases))).collect()}
    assert {text: got.get(i) for i, text in enumerate(cases)} == cases


def test_every_licence_sentence_is_reachable(spark):
    texts = [s + "." for s in licenses.SENTENCES.values()]
    assert licenses.license_findings(documents(spark, texts)).count() == len(texts)


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    sizes = {"a": 400, "b": 100, "c": 300, "d": 20, None: 80}
    rows = [(i, prose(rng, rng.randint(1, 60)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(5000, None, "a"), (5001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (7, None)], "doc_id long, quality int")
    got = mixing.mix(docs, labels).collect()
    again = mixing.mix(docs.repartition(5), labels).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again)) and len(got) == len(rows)
    taken, target, source = Counter(), {}, {i: s for i, _, s in rows}
    for r in got:
        assert r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s] - t) <= max(2, 0.01 * t) for s, t in target.items())
    quality = Counter((r.doc_id % 2, r.copies) for r in got if r.doc_id < 300)
    assert quality[1, 1] > quality[0, 1]  # better documents are sampled more often
    mixed = mixing.mixed(docs, labels)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_mix_of_nothing(spark):
    docs = documents(spark, ["a"]).where(F.lit(False))
    assert mixing.mix(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
