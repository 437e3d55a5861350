"""Tests that the index finds every license family phrase and requires key phrases to label notices.

All documents, including the corrupted license notices, are synthetic.
"""

import random
import re

from crosstally.llm import corpus, jobs
from crosstally.llm.licenses import LICENSE_NOTICES, scan_licenses
from tests.builders import append_input_file
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import documents, lower_ascii, random_sentence

LICENSE_FAMILIES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = {
        start: label
        for phrase, label in LICENSE_FAMILIES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_license_family_detection_matches_brute_force(spark, data_dir):
    rng = random.Random(16)
    fragments = (
        "CC|by|cc_BY|All rights|reserved|General|public license|é|😀|7|İ|rights".split(
            "|"
        )
    )
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", "-\n", "", "\xa0"])
            for _ in range(size)
        )
        for size in range(150)
    ]
    texts += [None, "cc by", random_sentence(rng, 50_000) + " cc by" * 5_000]
    append_input_file(data_dir, corpus.DOCUMENTS, enumerate(texts))
    result_df = jobs.license_labels(spark, data_dir)
    expected = [(doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(result_df.drop("labels", "score"), expected)
    assert "Python" not in get_physical_plan(result_df)


def test_identifies_license_notices_by_key_phrases(spark):
    mit_template = "# Permission is hereby granted, {}, to any\n# {} obtaining a copy of this software"
    cases = [
        (1, "Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        (1, "Licensed under the Apache License, Version 1.1.", []),
        (2, "See the GNU General Public License, version 3.", ["gpl-3.0"]),
        *[(3, mit_template.format("free of charge", "person"), ["mit"])] * 2,
        (4, mit_template.format("free of charge", "company"), ["mit"]),
        (5, mit_template.format("for a charge", "person"), []),
        (None, "The license of MIT. CC BY-SA and the MIT License", ["cc-by-sa", "mit"]),
        (6, None, []),
    ]
    docs_df = documents(spark, [case[:2] for case in cases], "words", "matches")
    result_df = scan_licenses(docs_df, LICENSE_NOTICES).select(
        "doc_id", "matches.label"
    )
    assert_same_rows(result_df, [(case[0], case[2]) for case in cases])
