"""Quality verdicts and licence statements on made-up documents."""
import itertools

import numpy as np

from dropwise.llm.licenses import SENTENCES, find_licenses
from dropwise.llm.line_quality import forward_backward, learn_quality, score_quality
from dropwise.llm.quality_rules import corpus_ratios, judge


def _corpus(spark):
    rng = np.random.default_rng(1)
    plain = [". ".join(" ".join(f"word{w}" for w in rng.integers(0, 300, 9)) for _ in range(6)).replace(". ", ".\n") for _ in range(60)]
    junk = [" | ".join(f"word{w}" for w in rng.integers(0, 300, 50)) for _ in range(30)]
    rows = [(i, t, i < 60) for i, t in enumerate(plain + junk)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id BIGINT, text STRING")
    return documents, spark.createDataFrame([(i, int(good)) for i, _, good in rows if i % 2], "doc_id BIGINT, quality INT")


def test_rules_tell_junk_from_plain_text(spark, documents, no_documents):
    corpus, labels = _corpus(spark)
    ratios = corpus_ratios(corpus, labels)
    kept = {r.doc_id for r in judge(corpus, ratios).where("kept").collect()}
    assert kept == set(range(60))
    judged = {r.doc_id: r for r in judge(documents, ratios).collect()}
    assert len(judged) == documents.count()
    assert judged[20][4:9] != judged[0][4:9] and judged[20].n_repeat_words == 40 and judged[20].base_failed
    assert judged[15].n_words == 0 and judged[15].base_failed and not judged[15].kept
    assert judged[21].word_chars == 22 and judged[21].n_symbols == 4
    assert judge(no_documents, ratios).isEmpty()
    assert not corpus_ratios(corpus, labels.limit(0)).any() and not corpus_ratios(no_documents, labels).any()


def test_every_good_label_counts(spark):
    documents = spark.range(100_100).selectExpr("id AS doc_id", "concat('word', id) AS text")
    assert not corpus_ratios(documents, documents.selectExpr("doc_id", "1 AS quality")).any()


def test_line_model_scores_unseen_documents(spark, documents, no_documents):
    corpus, labels = _corpus(spark)
    model = learn_quality(corpus, labels)
    scores = {r.doc_id: r.score for r in score_quality(corpus, model).collect()}
    assert min(scores[i] for i in range(60)) > max(scores[i] for i in range(60, 90))
    assert all(0 <= r.score <= 1 for r in score_quality(documents, model).collect())
    assert score_quality(no_documents, model).isEmpty()
    assert learn_quality(corpus, labels.limit(0)) == 0.5 and learn_quality(corpus, labels.where("quality = 1")) == 1.0
    assert score_quality(documents, 0.5).where("score = 0.5").count() == documents.count()


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, change, starts = rng.normal(size=9), rng.normal(size=(2, 2)), [0, 4, 5]
    good, pairs = np.zeros(9), np.zeros((2, 2))
    for a, b in zip(starts, [*starts[1:], 9]):
        ways = list(itertools.product((0, 1), repeat=b - a))
        weights = np.exp([scores[a:b] @ way + sum(change[p] for p in zip(way, way[1:])) for way in ways])
        weights /= weights.sum()
        good[a:b] = weights @ np.array(ways)
        for way, weight in zip(ways, weights):
            for pair in zip(way, way[1:]):
                pairs[pair] += weight
    found = forward_backward(scores, np.array(starts), change)
    assert np.allclose(found[0], good) and np.allclose(found[1], pairs)


def test_licences_need_their_sentences_in_order(spark):
    said = SENTENCES
    texts = [("plain text about nothing", []), (None, []), ("", []),
             ("Title\nReleased under the MIT License.\nMore.", ["MIT"]),
             (f"Copyright 2020 A. Person. {said['mit_grant']}\n\n{said['mit_notice'].replace(' copies', chr(10) + 'copies')}", ["MIT"]),
             (f"{said['mit_notice']} {said['mit_grant']}", []),
             (" ".join(said[k] for k in ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")), ["BSD-3-Clause"]),
             (f"{said['cc_by_nc_4']}\n{said['apache2_under']}\n{said['apache2_under']}", ["Apache-2.0", "CC-BY-NC-4.0"])]
    frame = spark.createDataFrame([(i, t, "mine") for i, (t, _) in enumerate(texts)], "doc_id BIGINT, text STRING, licenses STRING")
    assert {r.doc_id: r.licenses for r in find_licenses(frame).collect()} == {i: found for i, (_, found) in enumerate(texts)}


def test_common_notices_are_recognised(spark):
    gnu = "{} is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n * the Free Software Foundation{} {}"
    later = "either version {} of the License, or\n * (at your option) any later version."
    texts = [("Some prose.\nAll rights reserved.", ["LicenseRef-all-rights-reserved"]), ("A reserved person.", []),
             ("Copyright 2020 A. Person. All rights\nreserved.\n\n" + " ".join(SENTENCES[k] for k in ("bsd_grant", "bsd_source", "bsd_binary")), ["BSD-2-Clause"]),
             (gnu.format("This program", ";", "General Public License", ";", later.format(2)), ["GPL-2.0-or-later"]),
             (gnu.format("This program", ":", "General Public License", ",", later.format(3)), ["GPL-3.0-or-later"]),
             (gnu.format("This library", ";", "Lesser General Public License", ";", later.format(2.1)), ["LGPL-2.1-or-later"]),
             (gnu.format("This tool", ":", "Affero General Public License", ",", later.format(3)), ["AGPL-3.0-or-later"]),
             (gnu.format("This tool", ";", "General Public License", ";", "version 2 of the License."), ["GPL-2.0-only"]),
             ("This work is licensed under the GNU General Public License, version 2 or later.", ["GPL-2.0-or-later"]),
             ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", ["MPL-2.0"]),
             (SENTENCES["isc_grant"], ["ISC"]), ("This is free and unencumbered software released into the public domain.", ["Unlicense"])]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id BIGINT, text STRING")
    assert {r.doc_id: r.licenses for r in find_licenses(frame).collect()} == {i: found for i, (_, found) in enumerate(texts)}


def test_tags_readme_sentences_and_headings_are_recognised(spark):
    texts = [("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]), ("# SPDX-License-Identifier: GPL-2.0+\n", ["GPL-2.0-or-later"]),
             ("/* SPDX-License-Identifier: GPL-2.0 */", ["GPL-2.0-only"]), ("SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"]),
             ("Code.\n\nSPDX-License-Identifier: MIT OR Apache-2.0\n\nMore code.", ["Apache-2.0", "MIT"]),
             ("SPDX-License-Identifier: Other\nMIT", []),
             ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
             ("# Tool\nThis project is licensed under the MIT License - see the LICENSE.md file for details.\n", ["MIT"]),
             ("This software is released under the BSD 3-Clause\nLicense. See LICENSE for details.", ["BSD-3-Clause"]),
             ("This project is not licensed under the MIT License.", []), ("Please see the license file for details.", []),
             ("                                 Apache License\n                           Version 2.0, January 2004\n"
              "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS", ["Apache-2.0"]),
             ("some words of a very long text " * 100_000 + "\nReleased under the MIT License.", ["MIT"])]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] * 2, "doc_id BIGINT, text STRING")
    found = find_licenses(frame)
    assert sorted((r.doc_id, r.licenses) for r in found.collect()) == sorted((i, stated) for i, (_, stated) in enumerate(texts) for _ in range(2))
    assert find_licenses(frame.limit(0)).count() == 0
