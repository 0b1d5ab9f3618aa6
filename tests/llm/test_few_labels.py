"""Quality scores learnt from few labels."""

from __future__ import annotations

import numpy as np

from taxilake.llm import quality


def test_few_bad_labels_still_tell_good_from_bad(spark):
    rng = np.random.default_rng(2)
    good = "the river runs past old houses and people walk along its banks in the evening sun".split()
    # Made-up junk and made-up good text.
    rows = [(i, " ".join(rng.choice(good, 80)), 1) for i in range(40)] + [
        (100 + i, "".join(rng.choice(list("#$%&@!0123456789 "), 400)), 0) for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for few in (8, 1):
        model = quality.train_quality(docs, docs.where(f"doc_id < {100 + few}").select("doc_id", "quality"))
        found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
        assert max(found[i] for i in range(108, 116)) < min(found[i] for i in range(40))
